"""CSV exports for spreadsheets and DataFrame libraries: UTF-8, a header row, doubled quotes and untrimmed text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructType

from starsift.sources.files import resolve_hadoop_path, require_replaceable
from starsift.sources.tables import restore_partition_columns
from starsift.sources.task_files import FILE_SCHEMA, write_files

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "partitionOverwriteMode": "static",
}
_READ_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "multiLine": True}


def export_csv(
    rows: DataFrame, path: str, folders: Sequence[str] = ("category",)
) -> DataFrame:
    """Write ``rows`` as CSV, overwriting any previous export at ``path``, and read the export back.

    The output is partitioned by the ``folders`` columns. Rows sorted by those columns first keep their
    order within each file, and file names within a directory sort in Spark partition order.
    """
    _write_partitioned_csv(rows, path, folders)
    return read_export(rows.sparkSession, path, rows.schema, folders)


def export_per_owner(rows: DataFrame, path: str, summed: str) -> DataFrame:
    """Write one CSV file per entity, overwriting any export at ``path``, which executors must be able to access via PyArrow.

    The first three columns of ``rows`` are the category, entity id and row position; the rest are written. Returns each
    file's ``category``, ``entity_id`` and ``path``, with its ``header``, ``n_rows`` and the ``value_sum`` of the column
    ``summed`` as read back. The driver neither moves nor lists the files.
    """
    spark = rows.sparkSession
    category_col, entity_col, position_col, *output_cols = rows.columns
    # Fix the partition count: the cost depends on the number of files, which Spark cannot infer from the data size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartition(
        n_partitions, entity_col, category_col
    ).sortWithinPartitions(entity_col, category_col, position_col)
    csv_line = F.to_csv(F.struct(*output_cols), _WRITE_OPTIONS | {"header": False})
    lines = sorted_rows.select(
        *(
            column.cast("binary")
            for column in (F.col(category_col), F.col(entity_col), csv_line)
        )
    )

    _, hadoop_path = resolve_hadoop_path(spark, path)
    write_partition = partial(
        write_files,
        folder=hadoop_path.toString(),
        header=",".join(output_cols),
        summed=summed,
        single_precision=rows.schema[summed].dataType == FloatType(),
    )
    require_replaceable(spark, path)
    # Overwrite mode clears the directory before the tasks start writing to it.
    lines.toDF("category", "owner", "line").mapInArrow(
        write_partition, FILE_SCHEMA
    ).write.parquet(path, "overwrite")
    return (
        spark.read.schema(FILE_SCHEMA)
        .parquet(f"{path}/part-*")
        .select(
            F.col("category").cast("string"),
            F.col("owner").cast("string").alias("entity_id"),
            "header",
            "n_rows",
            "value_sum",
            F.concat(F.lit(f"{hadoop_path.toUri().toString()}/"), "file").alias("path"),
        )
    )


def export_small_csv(
    rows: DataFrame, path: str, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Run ``export_csv`` with a single file per category, for reports with a bounded row count per category."""
    return export_csv(
        rows.repartition("category").sortWithinPartitions("category", *sort_cols), path
    )


def add_header_only_files(
    folders: DataFrame, path: str, columns: Sequence[str]
) -> None:
    """Append a header-only file for each partition listed in ``folders``, since Spark skips empty partitions."""
    header = folders.select("*", *(F.lit(name).alias(name) for name in columns))
    header.write.partitionBy(*folders.columns).csv(path, "append", lineSep="\n")


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    folders: Sequence[str] = ("category",),
) -> DataFrame:
    """Read the output of ``export_csv``. Empty strings become null; all other values round-trip unchanged."""
    return restore_partition_columns(
        spark.read.options(**_READ_OPTIONS).csv(path, schema), *folders
    )


def _write_partitioned_csv(rows: DataFrame, path: str, folders: Sequence[str]) -> None:
    require_replaceable(rows.sparkSession, path)
    rows.write.options(**_WRITE_OPTIONS).partitionBy(*folders).csv(path, "overwrite")
