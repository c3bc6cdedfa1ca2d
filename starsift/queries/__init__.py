"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

The directory contains the tables listed in ``starsift.sources.tables``. Queries that write output use the
application's scratch directory; to retain that output, call the job in ``starsift.plans`` or
``starsift.streaming`` with your own output directory.

A ``..._SQL`` constant is the DuckDB reference implementation of the query above it and is not written to scale.
The tests check that both return the same result.
"""
