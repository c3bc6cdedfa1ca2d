"""Top-k selection and row numbering for groups too large for one task, such as a whole category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.joins import broadcast_if_small
from starsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

Order = Sequence[Column | str]

# Up to this total row count, a plain window is cheaper than range partitioning.
UNSLICED_ROWS = 100_000

# The largest k for which Spark, by default, applies a window group limit in each task before the shuffle.
_GROUP_LIMIT = 1_000


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Each task keeps only ``k`` rows per group before the shuffle, so large groups do not cause skew.
    """
    if k > _GROUP_LIMIT:
        return (
            add_row_numbers(df, order, rank=group_cols)
            .filter(f"rank < {k}")
            .withColumn("rank", F.expr("int(rank + 1)"))
        )
    # Sorting is fastest with the highest-cardinality column first, and group columns are listed from coarse to fine.
    rank = F.row_number().over(
        Window.partitionBy(*reversed(group_cols)).orderBy(*order)
    )
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def add_row_numbers(
    df: DataFrame, order: Order, **groupings: Sequence[str]
) -> DataFrame:
    """Add 0-based row numbers in ``order``. Each keyword maps an output column to the columns to group it by.

    ``order`` must have no ties and the group columns no nulls. With several groupings, each list of group
    columns must be a prefix of the longest one, which is used as the leading sort key.
    """
    full_order = [*max(groupings.values(), key=len), *order]
    materialized_df, (n_rows,) = materialize_with_metrics(df, F.count("*"))
    if n_rows > UNSLICED_ROWS:
        numbered_df = _add_row_numbers_by_partition(
            materialized_df, full_order, groupings
        )
        release_materialized(materialized_df)
        return numbered_df
    windows = {
        name: Window.partitionBy(*group_cols).orderBy(*full_order)
        for name, group_cols in groupings.items()
    }
    return materialized_df.withColumns(
        {
            name: F.row_number().over(window).cast("bigint") - 1
            for name, window in windows.items()
        }
    )


def _add_row_numbers_by_partition(
    df: DataFrame, order: Order, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Number the rows within evenly sized, sorted range partitions, then add an offset per partition and group.

    The offsets account for the rows in preceding partitions. The partitions are materialized first, because
    their bounds come from a sample and would differ if they were recomputed.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "slice": F.spark_partition_id(),
        "seq": F.monotonically_increasing_id(),
    }
    numbered_df = partitioned_df = materialize(sorted_df.withColumns(id_columns))
    for name, group_cols in groupings.items():
        sizes = partitioned_df.groupBy(*group_cols, "slice").agg(
            F.count("*").alias("size"), F.min("seq").alias("first_seq")
        )
        preceding_count = F.sum("size").over(
            Window.partitionBy(*group_cols).orderBy("slice")
        ) - F.col("size")
        offsets = broadcast_if_small(
            sizes.select(
                *group_cols, "slice", (preceding_count - F.col("first_seq")).alias(name)
            )
        )
        numbered_df = numbered_df.join(offsets, [*group_cols, "slice"])
    return numbered_df.selectExpr(
        *df.columns, *(f"seq + {name} AS {name}" for name in groupings)
    )
