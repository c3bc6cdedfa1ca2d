"""Readers and writers: raw dumps, CSV files, Parquet tables and versioned output."""
