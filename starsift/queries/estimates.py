"""Approximate queries that trade some accuracy for speed on very large datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches
from starsift.queries.inputs import load_clean_reviews


def approx_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts, per category and overall."""
    return sketches.approx_global_stats(load_clean_reviews(spark, data_dir))


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer counts per month, over the trailing year and cumulatively."""
    return sketches.approx_monthly_users(load_clean_reviews(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of review counts per user and per product, which indicate rating matrix sparsity."""
    return sketches.approx_activity_quantiles(load_clean_reviews(spark, data_dir))


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and products that account for at least 0.5% of their category's reviews."""
    return sketches.approx_heavy_hitters(load_clean_reviews(spark, data_dir))
