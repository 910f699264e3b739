"""Scratch storage and concurrent actions."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from paysieve.execution import (
    checkpoint,
    run_concurrently,
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
    written,
)
from tests.support import list_checkpoints


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert get_scratch_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_mock_session("yarn", None))


def test_scratch_dirs_are_unique_and_checkpoints_are_reliable(spark):
    assert create_scratch_dir(spark) != create_scratch_dir(spark)
    assert create_scratch_dir(spark).startswith(get_scratch_root(spark))
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_scratch_scope_cleans_up_all_but_retained_results(spark):
    initial_checkpoints = list_checkpoints(spark)
    with scratch_scope(spark) as keep:
        staged_df = written(spark.range(3))
        (checkpointed_df,) = run_concurrently(spark, lambda: checkpoint(staged_df))
        result_df = keep(checkpointed_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in staged_df.inputFiles()
    )
    assert list_checkpoints(spark) <= initial_checkpoints and result_df.count() == 3


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
