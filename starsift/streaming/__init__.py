"""Structured Streaming jobs.

Each job stores its checkpoint and output under one directory and resumes from there on restart. By
default a job processes all available data and stops; use ``StreamOptions`` to keep it running.
"""
