"""Shared fixtures, including the Spark session and input directories."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from paysieve.lake.zones import Lake
from paysieve.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    STATE_PARTITIONS,
    temporary_settings,
)
from paysieve.sources import folders, stored
from paysieve.warehouse.store import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables

# Low thresholds that force small inputs onto the query plans meant for very large groups.
TINY_LIMITS = {MAX_GROUP_ROWS: 7, MAX_BROADCAST_BYTES: 50}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(STATE_PARTITIONS, "3")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with the default size limits and once with `TINY_LIMITS`."""
    with temporary_settings(
        spark, TINY_LIMITS if request.param == "split groups" else {}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def new_process(monkeypatch) -> Callable[[], None]:
    """Return a callable that simulates a restart by resetting the record of created folders."""
    return lambda: monkeypatch.setattr(folders, "_MADE_HERE", set())


@pytest.fixture
def listings(monkeypatch) -> list[str]:
    """Record every path returned by the library's directory listings."""
    listed_paths = []
    original_matching = folders.matching

    def matching_spy(spark: SparkSession, pattern: str) -> list[str]:
        paths = original_matching(spark, pattern)
        listed_paths.extend(paths)
        return paths

    for module in (folders, stored):
        monkeypatch.setattr(module, "matching", matching_spy)
    return listed_paths


@pytest.fixture
def calls_of(monkeypatch) -> Callable[..., list]:
    """Return a helper that spies on a function or method, recording `capture(*args)` per call."""

    def spy_on(
        target: object, name: str, capture: Callable = lambda *args: args
    ) -> list:
        calls, original = [], getattr(target, name)

        def spy(*args, **kwargs):
            calls.append(capture(*args))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return calls

    return spy_on


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))
