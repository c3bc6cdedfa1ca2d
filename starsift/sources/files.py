"""Directory listings and completion markers on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files under a directory recursively, excluding its ``_SUCCESS`` marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount() - exists(
        spark, f"{path}/_SUCCESS"
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but previous Spark output, to guard against overwriting the wrong path."""
    if exists(spark, f"{path}/_SUCCESS"):
        return
    for name in list_folder(spark, path):
        if not name.startswith("part-") and "=" not in name:
            raise FileExistsError(
                f"{path} holds {name!r}, which is not the output of an earlier run"
            )


def write_json_atomic(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically create a small JSON file by writing a temporary file and renaming it."""
    folder, _ = path.rsplit("/", 1)
    file_system, temp_path = resolve_hadoop_path(
        spark, f"{folder}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(content), "utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by ``write_json_atomic``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the completion marker written by ``run_stage``."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def run_stage(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn(folder)`` unless a previous attempt completed, so that jobs can resume."""
    if is_finished(spark, folder):
        log.info("%s is already finished", folder)
        return
    write_fn(folder)
    write_json_atomic(
        spark,
        f"{folder}/{FINISHED_MARKER}",
        {"application": spark.sparkContext.applicationId},
    )
