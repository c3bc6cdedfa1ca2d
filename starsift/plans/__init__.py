"""Multi-step batch jobs that write their results to an output directory."""
