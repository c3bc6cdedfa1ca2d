"""Corpus table loading, plus deterministic fold assignment and sampling for training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# By default an Arrow batch of long texts can reach 64 MB, and every task holds several copies of it off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table with all its columns.

    Rows are large, so this also lowers the session's Arrow batch size limit unless it is already configured.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample approximately ``max_rows`` rows, never more. Return all rows if there are at most ``max_rows``.

    Rows are selected by content hash, so the sample does not depend on partitioning.
    """
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )
