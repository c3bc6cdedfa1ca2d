"""Parquet I/O for the input tables in a data directory and for outputs partitioned by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.schema import RAW_REVIEW_SCHEMA
from starsift.sources.files import exists, require_replaceable

_ARCHIVED_LINES_SCHEMA = (
    "category string, file_name string, line_no bigint, line string"
)

# Explicit schemas let every job skip schema inference from the Parquet footers.
SCHEMAS = {
    "reviews": f"category string, {RAW_REVIEW_SCHEMA}",
    "review_feed": f"delivery_id bigint, sent_at timestamp, category string, {RAW_REVIEW_SCHEMA}",
    "dump_lines": _ARCHIVED_LINES_SCHEMA,
    "csv_lines": _ARCHIVED_LINES_SCHEMA,
    "page_views": "view_id bigint, viewed_at timestamp, category string, page string, label string",
    "recommend_requests": "request_id bigint, requested_at timestamp, category string, user_id string",
    "saved_factors": "category string, side string, entity_id string, factors array<float>",
    "search_terms": "term_id bigint, target string, term string",
    "categories": "category string, description string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a job's result and return a DataFrame that reads from it."""
    require_replaceable(df.sparkSession, path)
    df.write.parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_category_partitions(df: DataFrame, path: str) -> None:
    """Overwrite or add the category partitions present in ``df``, leaving all other partitions untouched."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="category"
    )


def append_batch(
    df: DataFrame, path: str, batch_id: int, by_category: bool = True
) -> None:
    """Append a batch to a table idempotently: a replayed batch overwrites its own partitions."""
    partition_columns = ["category", "batch_id"] if by_category else ["batch_id"]
    writer = df.withColumn("batch_id", F.lit(batch_id)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", partitionBy=partition_columns)


def read_partitioned_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table partitioned by category, using the given ``schema``."""
    return restore_partition_columns(
        spark.read.schema(schema).parquet(path).drop("batch_id"), "category"
    )


def read_batches(
    spark: SparkSession, path: str, schema: StructType | str, by_category: bool = True
) -> DataFrame:
    """Read a table written by ``append_batch``; the result is empty until the first batch is written."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    if by_category:
        return read_partitioned_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def restore_partition_columns(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Move the partition columns to the front and restore the empty strings that Spark reads back as null."""
    return df.selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in partition_columns),
        *(f"`{name}`" for name in df.columns if name not in partition_columns),
    )
