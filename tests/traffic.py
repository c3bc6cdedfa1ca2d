"""Collect per-stage input, shuffle and memory metrics from the Spark session's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    name: str
    shuffled_bytes: int
    shuffled_rows: int
    memory_bytes: int
    input_rows: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the stage metrics of the jobs run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    stages = []
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            shuffle_metrics = attempt.shuffleWriteBytes(), attempt.shuffleWriteRecords()
            stages.append(
                StageMetrics(
                    attempt.name(),
                    *shuffle_metrics,
                    attempt.peakExecutionMemory(),
                    attempt.inputRecords(),
                )
            )
