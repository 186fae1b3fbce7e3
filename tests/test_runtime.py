"""Test scratch storage, concurrent jobs, package distribution and temporary Spark settings."""

import os
import subprocess
import sys
from contextlib import ExitStack

import pytest
from pyspark import SparkFiles

from tillhouse.runtime import (
    materialize,
    scratch_path,
    ship_package,
    run_concurrently,
    switched_on,
)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())
    assert scratch_path(spark) != scratch_path(spark)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_package_is_importable_from_shipped_archive(spark, tmp_path):
    ship_package(spark)
    archive_env = {"PYTHONPATH": SparkFiles.get("tillhouse-modules.zip")}
    command = [sys.executable, "-c", "import tillhouse.quality.payloads"]
    subprocess.run(command, cwd=tmp_path, env=os.environ | archive_env, check=True)


def test_config_stays_enabled_until_last_context_exits(spark, configure):
    config_key = "spark.sql.caseSensitive"
    configure({config_key: False})
    with ExitStack() as stack:
        with switched_on(spark, config_key):
            stack.enter_context(switched_on(spark, config_key))
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
