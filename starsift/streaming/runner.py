"""Helpers for reading directories as streams and starting ``foreachBatch`` queries."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.kernels import deduplicate_within_batches
from starsift.sources.files import count_files
from starsift.sources.scratch import scratch_scope

BACKFILL_BATCHES = 3

# Target rows per state partition in a backfill: Spark never coalesces them and commits each one in every batch.
_MIN_PARTITION_ROWS = 10_000

# A single task can handle a backfill of up to this many rows, even if they are all duplicates.
_PRE_DEDUP_ROW_THRESHOLD = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Late deliveries are never dropped, so state is never evicted and must be able to grow beyond the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. ``state_partitions`` defaults to the
    session's shuffle partitions and is fixed when the query first starts. ``thin_redeliveries`` enables pre-shuffle
    deduplication (see ``deduplicate_deliveries``) and can change between restarts.
    """

    interval: str | None = None
    state_partitions: int | None = None
    thin_redeliveries: bool = True


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream with a fixed schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    table: DataFrame, folder: str, n_batches: int = BACKFILL_BATCHES
) -> tuple[DataFrame, StreamOptions]:
    """Return a stored table as a stream of about ``n_batches`` micro-batches, with options sized for the backfill.

    The rows are copied to ``folder``, which must not exist yet, without a shuffle.
    """
    spark, n_rows = table.sparkSession, table.count()
    table.write.option("maxRecordsPerFile", math.ceil(n_rows / n_batches)).parquet(
        folder
    )
    stream = read_parquet_stream(
        spark,
        folder,
        table.schema,
        max(1, math.ceil(count_files(spark, folder) / n_batches)),
    )
    n_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), n_rows // _MIN_PARTITION_ROWS + 1
    )
    return stream, StreamOptions(
        state_partitions=n_partitions,
        thin_redeliveries=n_rows > _PRE_DEDUP_ROW_THRESHOLD,
    )


def deduplicate_deliveries(feed: DataFrame, options: StreamOptions) -> DataFrame:
    """Deduplicate a stream by ``delivery_id``, however late the duplicates arrive. Only the ids are kept in state.

    Streaming deduplication runs after a shuffle, which sends all duplicates of a delivery to the same task. To
    limit that skew, each task first deduplicates its own Arrow batches if ``options.thin_redeliveries`` is set.
    """
    if options.thin_redeliveries:
        feed = feed.mapInArrow(
            lambda batches: deduplicate_within_batches(batches, "delivery_id"),
            feed.schema,
        )
    return feed.dropDuplicates(["delivery_id"])


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``handler`` must be idempotent, since a restart may replay the last batch."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, batch_id)

    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handle_with_cleanup)
    )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _settings_lock:
        settings = {
            name: value
            for name, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        if options.state_partitions:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(options.state_partitions)
        with _temporary_conf(spark, settings):
            return writer.trigger(**trigger).start()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them on startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
