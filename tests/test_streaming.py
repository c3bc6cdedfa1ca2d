"""Tests for streaming jobs, including recovery from a failure between writing a batch and committing it."""

import threading

import pytest
from starsift.plans.ingest import write_review_table
from starsift.streaming import live_tables, runner
from tests.builders import make_delivery, table
from tests.compare import connect_duckdb, collect_sorted_rows


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


def test_bulk_redeliveries_are_deduplicated_before_state_store(spark, tmp_path):
    feed_df = table(
        spark,
        "review_feed",
        [make_delivery(1, "u", "p")] * 30_000 + [make_delivery(2, "u", "p")],
    )
    feed_df.coalesce(1).write.parquet(str(tmp_path / "landing"))
    job = live_tables.LiveUserStats(spark, str(tmp_path / "out"))
    query = job.start(
        runner.read_parquet_stream(spark, str(tmp_path / "landing"), feed_df.schema)
    )
    query.awaitTermination()
    (dedupe_operator,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert collect_sorted_rows(job.read(), "total_reviews") == [(2,)]
