"""Intermediate tables materialized in the cluster's shared checkpoint directory.

They survive executor loss, so a failure never forces a long lineage to be recomputed.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starsift.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_session_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``, which MLlib is pointed to as well.

    Only a local session may fall back to a temporary folder, removed when it ends: executors on other machines
    cannot see it.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
        file_system, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        file_system.deleteOnExit(hadoop_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    with _lock:
        if spark.sparkContext not in _session_folders:
            scratch_dir = (
                f"{get_checkpoint_dir(spark).rstrip('/')}/starsift-{uuid.uuid4().hex}"
            )
            file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _session_folders[spark.sparkContext] = scratch_dir
        return f"{_session_folders[spark.sparkContext]}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a join broadcasts the table
    only if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    _scope.get([]).append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``rows`` and return the table along with the aggregate metrics observed during the write."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation,
            *(metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)),
        )
    )
    return table, tuple(observation.get[f"measure_{i}"] for i in range(len(metrics)))


def stored_bytes(table: DataFrame) -> int:
    """Return the on-disk size, in bytes, of a table returned by ``materialize``."""
    file_system, hadoop_path = resolve_hadoop_path(
        table.sparkSession, _table_folders[table]
    )
    return file_system.getContentSummary(hadoop_path).getLength()


class ScratchScope:
    """Tracks the tables materialized inside a ``scratch_scope``."""

    def __init__(self) -> None:
        self.tables: list[DataFrame] = []
        self._outer = _scope.get([])

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup and transfer it to the enclosing scope, if any."""
        self.tables[:] = [other for other in self.tables if other is not table]
        self._outer.append(table)
        return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Release all tables materialized in the block on exit. Can also decorate a job that writes all its results."""
    scope = ScratchScope()
    token = _scope.set(scope.tables)
    try:
        yield scope
    finally:
        _scope.reset(token)
        release_materialized(*scope.tables)


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``; other DataFrames are ignored."""
    for table in tables:
        path = _table_folders.pop(table, None)
        if path is not None:
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)
