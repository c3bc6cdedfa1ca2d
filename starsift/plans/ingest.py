"""Review ingestion: load raw dumps into CSV or the review table, and read cleaned reviews by category."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.operators.cleaning import clean_reviews, outcome_counts, rejected_reviews
from starsift.operators.joins import broadcast_if_small
from starsift.schema import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS
from starsift.sources.csv_files import read_reviews_csv
from starsift.sources.dumps import parse_dumps, read_review_dump
from starsift.sources.exports import add_header_only_files, export_csv
from starsift.sources.layout import FILE_KEY, RawFiles, list_category_folders
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.tables import (
    empty_table,
    read_partitioned_table,
    overwrite_category_partitions,
    write_table,
)

log = logging.getLogger(__name__)


class InvalidCategoryError(ValueError):
    """Raised when the requested category is not supported."""


class MissingDataError(FileNotFoundError):
    """Raised when a supported category has no data files."""


def read_review_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table of raw reviews partitioned by category."""
    return read_partitioned_table(spark, table, f"category string, {RAW_REVIEW_SCHEMA}")


def write_review_table(reviews: DataFrame, table: str) -> int:
    """Overwrite the matching category partitions with the raw reviews and return the number of rows written."""
    observation = Observation()
    overwrite_category_partitions(
        reviews.select("category", *REVIEW_COLUMNS).observe(
            observation, F.count("*").alias("n")
        ),
        table,
    )
    n_records = observation.get["n"]
    log.info("wrote %d records to %s", n_records, table)
    return n_records


@scratch_scope()
def ingest_reviews(
    spark: SparkSession, dumps: RawFiles, table: str, on_error: str = "null"
) -> int:
    """Parse dumps into the review table without dropping any records, and return the record count."""
    return write_review_table(read_review_dump(spark, dumps, on_error), table)


def ingest_csv_files(spark: SparkSession, files: RawFiles, table: str) -> int:
    """Load review CSV files into the review table without dropping any lines, and return the record count."""
    return write_review_table(read_reviews_csv(spark, files), table)


def reload_from_dumps(spark: SparkSession, dumps: RawFiles, table: str) -> DataFrame:
    """Overwrite the categories that have dump records, then return counts for every category in the table."""
    with scratch_scope() as scope:
        records = read_review_dump(spark, dumps, "null")
        write_review_table(records, table)
        replaced_categories = scope.keep(
            materialize(records.selectExpr("category", "true AS replaced").distinct())
        )
    category_counts = (
        read_review_table(spark, table)
        .groupBy("category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("product_id").alias("n_products"),
        )
    )
    return category_counts.join(replaced_categories, "category", "left").selectExpr(
        "category",
        "replaced IS NOT NULL AS replaced",
        "n_rows",
        "n_users",
        "n_products",
    )


def validate_dumps(spark: SparkSession, dumps: RawFiles, out: str) -> DataFrame:
    """Return a validation report per dump without loading it. Write malformed lines to ``<out>/malformed_lines``."""
    with scratch_scope() as scope:
        parsed = parse_dumps(spark, dumps)
        export_csv(parsed.malformed_lines(), f"{out}/malformed_lines")
        return scope.keep(materialize(parsed.file_reports()))


@scratch_scope()
def convert_dumps(
    spark: SparkSession, dumps: RawFiles, out: str
) -> tuple[DataFrame, DataFrame]:
    """Convert each dump to CSV under ``<out>/csv``, rejecting the entire dump if it has a malformed number.

    Returns the converted records, read back from CSV, and the report written to ``<out>/report``, which has
    either ``n_records`` or an ``error`` for each dump.
    """
    parsed = parse_dumps(spark, dumps)
    file_results = parsed.file_reports().selectExpr(
        *FILE_KEY,
        "IF(accepted, n_records, NULL) AS n_records",
        "'malformed number in line ' || first_malformed_line AS error",
    )
    report = write_table(file_results, f"{out}/report")
    accepted_records = parsed.records().join(
        broadcast_if_small(report.filter("error IS NOT NULL")), FILE_KEY, "anti"
    )
    converted = export_csv(accepted_records, f"{out}/csv", FILE_KEY)
    add_header_only_files(
        report.filter("n_records = 0").select(FILE_KEY), f"{out}/csv", REVIEW_COLUMNS
    )
    return converted, report


def audit_cleaning(raw_reviews: DataFrame, out: str) -> DataFrame:
    """Write the reviews rejected by cleaning to ``<out>/dropped`` and return counts of all reviews by outcome."""
    write_table(rejected_reviews(raw_reviews), f"{out}/dropped")
    return outcome_counts(raw_reviews)


def load_category(
    spark: SparkSession,
    root: str,
    category: str,
    on_offer: Collection[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Load one category's cleaned reviews from the review table or a CSV directory, scanning only its partition."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"file_format must be 'parquet' or 'csv', not {file_format!r}")
    if category not in on_offer:
        raise InvalidCategoryError(f"category {category!r} is not on offer")
    folder = list_category_folders(spark, root).get(category)
    if folder is None:
        raise MissingDataError(f"no data for category {category!r} in {root}")
    if file_format == "csv":
        return clean_reviews(
            read_reviews_csv(spark, RawFiles(root, only=(folder,))).drop("file_name")
        )
    return clean_reviews(
        read_review_table(spark, root).filter(F.col("category") == category)
    )


def load_requested_categories(
    spark: SparkSession, views: DataFrame, on_offer: DataFrame, csv_root: str
) -> DataFrame:
    """Load every category in ``views`` in bulk and return its view count, review count and ``status``.

    Unlike ``load_category``, errors are reported in ``status`` (``invalid``, ``missing`` or ``ok``) instead of
    being raised. Only the directories of ``ok`` categories are read.
    """
    folders = list_category_folders(spark, csv_root)
    status = (
        F.when(F.col("offered").isNull(), "invalid")
        .when(F.col("category").isin(*folders), "ok")
        .otherwise("missing")
    )
    requested = views.groupBy("category").agg(F.count("*").alias("n_views"))
    requested = requested.join(
        on_offer.selectExpr("category", "true AS offered"), "category", "left"
    )
    requested = requested.select("category", status.alias("status"), "n_views")

    valid_folders = tuple(
        folders[row.category]
        for row in requested.filter("status = 'ok'").take(len(folders))
    )
    if valid_folders:
        reviews = clean_reviews(
            read_reviews_csv(spark, RawFiles(csv_root, only=valid_folders))
        )
    else:
        reviews = empty_table(spark, "category string")
    return requested.join(
        reviews.groupBy("category").count(), "category", "left"
    ).selectExpr(
        *requested.columns, "IF(status = 'ok', coalesce(count, 0), NULL) AS n_reviews"
    )
