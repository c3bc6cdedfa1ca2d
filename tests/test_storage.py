from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starsift.parallel import run_concurrently
from starsift.sources.files import exists, run_stage
from starsift.sources.scratch import (
    get_checkpoint_dir,
    materialize,
    materialize_with_metrics,
    release_materialized,
    scratch_scope,
)
from starsift.sources.tables import write_table
from tests.builders import table

KEY_VALUE_SCHEMA = "key string, value int"


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    materialized_df = materialize(spark.range(3))
    path = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    release_materialized(materialized_df)
    assert not path.exists()


def test_scratch_scope_releases_its_tables_from_all_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dfs = [
            materialize(unscoped_df),
            *run_concurrently(spark, [lambda: materialize(unscoped_df)]),
        ]
        paths = [Path(urlparse(df.inputFiles()[0]).path) for df in scoped_dfs]
    assert not any(path.exists() for path in paths)
    assert unscoped_df.count() == 3


def test_release_ignores_non_scratch_tables(spark, tmp_path):
    table_df = write_table(spark.range(3), str(tmp_path / "mine"))
    release_materialized(table_df)
    assert table_df.count() == 3


@pytest.mark.parametrize("size", [0, 100])
def test_metrics_cover_all_rows(spark, size):
    _, metrics = materialize_with_metrics(
        spark.range(size).distinct(), F.count("*"), F.max("id")
    )
    assert tuple(metrics) == (size, size - 1 if size else None)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_stage_reruns_after_failure_and_is_skipped_after_success(spark, tmp_path):
    calls = []

    def flaky_write(output_dir):
        calls.append(output_dir)
        if len(calls) == 1:
            raise OSError("stopped")

    with pytest.raises(OSError):
        run_stage(spark, str(tmp_path), flaky_write)
    run_stage(spark, str(tmp_path), flaky_write)
    run_stage(spark, str(tmp_path), flaky_write)
    assert len(calls) == 2
