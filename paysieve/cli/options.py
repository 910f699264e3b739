"""Shared CLI options and the decorator for declaring subcommands."""

from __future__ import annotations

from argparse import Namespace
from calendar import monthrange
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import SparkSession

from paysieve import catalog
from paysieve.screening.rules import DEFAULT_RULES, FraudRules
from paysieve.streaming.runner import EVERY_MINUTE
from paysieve.warehouse.store import Warehouse

Job = Callable[[SparkSession, Namespace], int | None]


def _parse_month_range(text: str) -> tuple[date, date]:
    start = date.fromisoformat(f"{text}-01")
    return start, start.replace(day=monthrange(start.year, start.month)[1])


OPTIONS = {
    "name": {"choices": list(catalog.get_all_queries()), "metavar": "QUERY"},
    "--data": {"required": True, "help": "folder of input tables, each <name>.parquet"},
    "--input": {"required": True, "help": "Parquet data with raw transactions"},
    "--files": {"required": True, "help": "folder of CSV files"},
    "--pattern": {"help": "pattern of the file names to take"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--batch": {"action": "append", "help": "take only this batch; may be repeated"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--database": {
        "help": "also keep the star tables in this database of Spark's catalog"
    },
    "--new-only": {
        "action": "store_true",
        "help": "skip the lake's runs loaded this way before",
    },
    "--drop": {"action": "store_true", "help": "drop the tables first"},
    "--month": {
        "type": _parse_month_range,
        "help": "take only the facts of this month, such as 2025-12",
    },
    "--inbox": {"required": True, "help": "folder in which raw batches arrive"},
    "--topic": {
        "required": True,
        "help": "folder of the alert topic, or kafka://SERVERS/NAME",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the job records its progress",
    },
    "--accounts": {"required": True, "help": "Parquet data with the user accounts"},
    "--output": {"required": True, "help": "folder for the job's results"},
    "--model": {"required": True, "help": "folder of the fraud model"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--amount-threshold": {"type": Decimal, "default": DEFAULT_RULES.amount_threshold},
    "--attempt-threshold": {"type": int, "default": DEFAULT_RULES.attempt_threshold},
    "--frequency-threshold": {
        "type": int,
        "default": DEFAULT_RULES.frequency_threshold,
    },
    "--security-keywords": {"nargs": "*", "default": DEFAULT_RULES.security_keywords},
    "--interval": {
        "type": float,
        "default": EVERY_MINUTE.interval_seconds,
        "help": "in seconds",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
}
RULE_OPTIONS = (
    "--amount-threshold --attempt-threshold --frequency-threshold --security-keywords"
)
WAREHOUSE_OPTIONS = "--warehouse --database"
SCHEDULE_OPTIONS = "--interval --once"


class Command(NamedTuple):
    """A subcommand. `function` supplies its name and help text and returns an exit code or None."""

    function: Job
    options: list[str]


def command(*options: str) -> Callable[[Job], Command]:
    """Declare a subcommand named after the function, given space-separated `OPTIONS` keys."""
    return lambda function: Command(function, " ".join(options).split())


def build_fraud_rules(args: Namespace) -> FraudRules:
    """Build `FraudRules` from the parsed `RULE_OPTIONS` arguments."""
    thresholds = (
        args.amount_threshold,
        args.attempt_threshold,
        args.frequency_threshold,
    )
    return FraudRules(*thresholds, security_keywords=tuple(args.security_keywords))


def build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Build a `Warehouse` from the parsed `WAREHOUSE_OPTIONS` arguments."""
    return Warehouse(spark, args.warehouse, args.database)
