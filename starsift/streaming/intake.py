"""Streaming ingestion of reviews from the review feed and from dump files in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.cleaning import clean_reviews, rejected_reviews
from starsift.schema import CLEAN_REVIEW_SCHEMA, RAW_REVIEW_SCHEMA
from starsift.sources.dumps import read_review_dump
from starsift.sources.layout import RawFiles
from starsift.sources.tables import append_batch, read_batches
from starsift.streaming.runner import (
    StreamOptions,
    deduplicate_deliveries,
    start_foreach_batch,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FeedCleaner:
    """Deduplicates deliveries, stores valid ones as clean reviews and quarantines the rest with a rejection reason."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark = spark
        self.out = out

    def start(
        self, feed: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query on the raw feed."""
        return start_foreach_batch(
            deduplicate_deliveries(feed, options),
            self._store,
            f"{self.out}/checkpoint",
            "append",
            options,
        )

    def read(self) -> DataFrame:
        """Return the clean deliveries written so far."""
        return self._read("reviews", CLEAN_REVIEW_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the deliveries rejected so far, unchanged, with their ``outcome``."""
        return self._read("quarantine", f"{RAW_REVIEW_SCHEMA}, outcome string")

    def _read(self, table_name: str, review_schema: str) -> DataFrame:
        schema = (
            f"category string, delivery_id bigint, sent_at timestamp, {review_schema}"
        )
        return read_batches(self.spark, f"{self.out}/{table_name}", schema)

    def _store(self, deliveries: DataFrame, batch_id: int) -> None:
        deliveries.persist()
        try:
            append_batch(clean_reviews(deliveries), f"{self.out}/reviews", batch_id)
            append_batch(
                rejected_reviews(deliveries), f"{self.out}/quarantine", batch_id
            )
        finally:
            deliveries.unpersist()


class DumpLoader:
    """Appends the records of each dump in a landing directory to a review table, exactly once.

    The stream tracks only file names. Each micro-batch's dumps then go through the batch parser, so a large dump
    is still split across many tasks. A dump must arrive atomically with all its parts, e.g. through a rename.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.spark = spark
        self.out = out

    def start(
        self,
        landing_dir: str,
        options: StreamOptions = StreamOptions(),
        files_per_batch: int = 1_000,
    ) -> StreamingQuery:
        """Watch ``<landing_dir>/<category>/``. A multi-part dump is loaded as soon as any part is discovered."""
        dumps = RawFiles(landing_dir)
        # A moved file keeps its modification time, and by default Spark would skip files that are a week old.
        source_options = {
            "maxFilesPerTrigger": files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        files = self.spark.readStream.load(
            *dumps.paths, format="binaryFile", schema=_FILE_SCHEMA, **source_options
        )
        dump_path_pattern = (
            rf"^([^/]*(?://[^/]*)?+(?:/[^/]+){{{dumps.name_position(self.spark)}}})"
        )
        new_dumps = (
            files.select(F.regexp_extract("path", dump_path_pattern, 1).alias("dump"))
            .filter("dump != ''")
            .distinct()
        )

        def load_batch(batch: DataFrame, batch_id: int) -> None:
            paths = tuple(row.dump for row in batch.collect())
            if paths:
                records = read_review_dump(
                    self.spark, RawFiles(landing_dir, only=paths), "null"
                )
                append_batch(records, f"{self.out}/reviews", batch_id)

        return start_foreach_batch(
            new_dumps, load_batch, f"{self.out}/checkpoint", "append", options
        )

    def read(self) -> DataFrame:
        """Return the records loaded so far, with the name of their source dump."""
        return read_batches(
            self.spark,
            f"{self.out}/reviews",
            f"category string, file_name string, {RAW_REVIEW_SCHEMA}",
        )
