"""Registry of built-in queries. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "screening",
    "lake",
    "warehouse",
    "plans",
    "streaming",
    "quality",
    "registers",
    "finance",
    "fraud",
    "traffic",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's `queries` module, keyed by name."""
    module = importlib.import_module(f"paysieve.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
