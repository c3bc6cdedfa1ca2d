"""Read review CSV files from external tools, where headers and column order vary by file.

Spark applies one schema by position to all files in a scan. The files are therefore read together as
positional string fields and joined to a small header table that maps each column to its position. This
takes two scans regardless of the number of files and layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.numbers import is_number, parse_number, parse_whole_part
from starsift.operators.joins import broadcast_if_small
from starsift.schema import REVIEW_COLUMNS, REVIEW_TYPES
from starsift.sources.layout import FILE_KEY, RawFiles
from starsift.sources.scratch import materialize_with_metrics

# Matches a comma and captures the quoted or unquoted header field after it.
_HEADER_FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'


def read_reviews_csv(spark: SparkSession, files: RawFiles) -> DataFrame:
    """Return one row per data line, with its file key and the ten typed review columns.

    Types are fixed rather than inferred, so ids keep their leading zeros. Missing columns, empty or missing
    fields and unparseable numbers become null; unknown columns and blank lines are ignored.
    """
    _, fields = _scan_csv_files(spark, files)
    return fields.select(
        *FILE_KEY, *(_cast_review_column(name).alias(name) for name in REVIEW_COLUMNS)
    )


def infer_csv_schemas(spark: SparkSession, files: RawFiles) -> DataFrame:
    """Return the position and inferred type of each review column in each file.

    ``inferred_type`` is ``absent``, ``empty``, ``integer``, ``decimal`` or ``text``. ``loses_zeros`` flags
    integer columns whose values would lose a leading zero.
    """
    headers, fields = _scan_csv_files(spark, files)
    key = [*FILE_KEY, "column_name"]
    value = F.col("value")
    values = fields.unpivot(FILE_KEY, REVIEW_COLUMNS, "column_name", "value").filter(
        value.isNotNull()
    )
    profiles = values.groupBy(key).agg(
        F.count("*").alias("n_values"),
        F.bool_and(is_number(value, "bigint")).alias("integers"),
        F.bool_and(is_number(value, "double")).alias("decimals"),
        F.bool_or(value.rlike(r"\A0[0-9]")).alias("zero_led"),
    )
    header_positions = headers.select(*FILE_KEY, "spaces_only", "place.*").unpivot(
        [*FILE_KEY, "spaces_only"], REVIEW_COLUMNS, "column_name", "place"
    )
    positions = header_positions.groupBy(key).agg(
        F.min("place").alias("position"),
        F.expr("sum(IF(place = 1, spaces_only, 0)) AS spaces_only"),
    )
    return positions.join(profiles, key, "left").selectExpr(
        *key,
        "position",
        "coalesce(n_values, 0) + spaces_only AS n_values",
        """CASE WHEN position IS NULL THEN 'absent' WHEN spaces_only > 0 THEN 'text' WHEN n_values IS NULL THEN 'empty'
                WHEN integers THEN 'integer' WHEN decimals THEN 'decimal' ELSE 'text' END AS inferred_type""",
        "coalesce(integers AND zero_led AND spaces_only = 0, false) AS loses_zeros",
    )


def _cast_review_column(name: str) -> Column:
    raw_col = F.col(name)
    if REVIEW_TYPES[name] == "bigint":
        return parse_whole_part(raw_col)
    return (
        parse_number(raw_col, "double") if REVIEW_TYPES[name] == "double" else raw_col
    )


def _scan_csv_files(
    spark: SparkSession, files: RawFiles
) -> tuple[DataFrame, DataFrame]:
    """Return the header table and the data rows, with fields mapped to the review columns as strings."""
    last_position = F.greatest(*(f"place.{name}" for name in REVIEW_COLUMNS))
    headers, (max_position,) = materialize_with_metrics(
        _parse_headers(spark, files), F.max(last_position)
    )
    positions = range(1, (max_position or 1) + 1)
    # The unused column triggers column pruning, so the parser pads short lines instead of raising and recovering for each.
    schema = ", ".join(
        f"field_{position} string" for position in (*positions, "unused")
    )
    lines = files.reader(spark).csv(files.paths, schema, header=True, escape='"')
    when_clauses = " ".join(
        f"WHEN {position} THEN field_{position}" for position in positions
    )
    fields = (
        lines.selectExpr("*", "_metadata.file_path AS uri")
        .join(broadcast_if_small(headers), "uri")
        .selectExpr(
            *FILE_KEY,
            *(
                f"CASE place.{name} {when_clauses} END AS {name}"
                for name in REVIEW_COLUMNS
            ),
        )
    )
    return headers, fields


def _parse_headers(spark: SparkSession, files: RawFiles) -> DataFrame:
    """Return one row per physical file, with each review column's first header position (1-based) in ``place``.

    ``spaces_only`` counts whitespace-only lines, which Spark's CSV reader skips.
    """
    lines = (
        files.reader(spark)
        .text(files.paths)
        .select(
            F.expr("_metadata.file_path AS uri"),
            F.expr("_metadata.file_block_start AS split"),
            F.col("value").rlike(r"\A[\x00- ]+\z").alias("is_spaces"),
            "value",
        )
    )
    candidate_lines = lines.filter("is_spaces OR (split = 0 AND value != '')")
    raw_headers = (
        candidate_lines.withColumn("seq", F.monotonically_increasing_id())
        .groupBy("uri")
        .agg(
            F.expr("min_by(value, seq) FILTER (WHERE NOT is_spaces) AS header"),
            F.count_if("is_spaces").alias("spaces_only"),
        )
    )
    names = F.regexp_extract_all(F.expr("',' || header"), F.lit(_HEADER_FIELD_PATTERN))
    unquoted = F.transform(names, lambda name: F.regexp_replace(name, '^"(.*)"$', "$1"))
    position_exprs = ", ".join(
        f"int(nullif(array_position(names, '{name}'), 0)) AS {name}"
        for name in REVIEW_COLUMNS
    )
    headers = raw_headers.withColumn("names", unquoted).selectExpr(
        "uri", "spaces_only", f"struct({position_exprs}) AS place"
    )
    return headers.withColumns(files.identify(spark, F.col("uri")))
