"""Subcommands for the batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from paysieve import catalog
from paysieve.cli.options import (
    RULE_OPTIONS,
    WAREHOUSE_OPTIONS,
    command,
    build_fraud_rules,
    build_warehouse,
)
from paysieve.lake import deliveries, exports
from paysieve.lake.zones import Lake
from paysieve.models import classifier
from paysieve.plans.inputs import read_payments_with_parties
from paysieve.plans.pipeline import (
    PROCESSED_FILE_GLOB,
    load_processed_files,
    run_pipeline,
)
from paysieve.schemas import RAW_TRANSACTION
from paysieve.screening.cleaning import clean
from paysieve.sources.delivered_csv import TRANSACTION_FILES, from_folder
from paysieve.sources.jdbc import JDBC_SETTINGS, configured_database
from paysieve.sources.tables import read_declared, read_table
from paysieve.warehouse import integrity, reports
from paysieve.warehouse.dimensions import merge_company_register
from paysieve.warehouse.load import load_new_runs, load_processed_zone
from paysieve.warehouse.publish import PublishedStar
from paysieve.warehouse.release import release_cleared
from paysieve.warehouse.status import upsert_payment_states


def _show_run_report(lake: Lake, run: int) -> None:
    lake.snapshot(among=[run]).report().orderBy("batch_id").show(truncate=False)


@command("--input --lake")
def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw batches into the lake's CSV landing zone."""
    Lake(spark, args.lake).raw.land(read_declared(spark, args.input, RAW_TRANSACTION))


@command("--lake --batch", RULE_OPTIONS)
def screen(spark: SparkSession, args: Namespace) -> None:
    """Screen landed batches and overwrite their previous output in the lake zones."""
    lake = Lake(spark, args.lake)
    _show_run_report(
        lake, lake.screen(lake.raw.read(args.batch), build_fraud_rules(args))
    )


@command("--files --pattern --lake", RULE_OPTIONS)
def screen_files(spark: SparkSession, args: Namespace) -> None:
    """Screen incoming CSV files and write the results to the lake zones."""
    lake = Lake(spark, args.lake)
    pattern = args.pattern or TRANSACTION_FILES
    files = from_folder(spark, args.files, pattern)
    _show_run_report(
        lake, deliveries.screen_files(files, lake, build_fraud_rules(args))
    )


@command("--lake")
def compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake zones into a single run."""
    print(f"The zones are now run {Lake(spark, args.lake).compact()}.")


@command(WAREHOUSE_OPTIONS)
def compact_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Compact each warehouse table into a single part and list the obsolete directories."""
    print(*build_warehouse(spark, args).compact(), sep="\n")


@command(WAREHOUSE_OPTIONS)
def audit_keys(spark: SparkSession, args: Namespace) -> None:
    """Check all keys of the warehouse. A load checks only the facts that it adds."""
    integrity.verify_integrity(build_warehouse(spark, args))


@command(WAREHOUSE_OPTIONS, "--month")
def revenue(spark: SparkSession, args: Namespace) -> None:
    """Show the warehouse's volume and fees, with subtotals."""
    warehouse = build_warehouse(spark, args)
    report_source = warehouse.during(*args.month) if args.month else warehouse
    reports.revenue_rollup(report_source).orderBy("level").show(100)


@command("--lake --data", WAREHOUSE_OPTIONS)
def release(spark: SparkSession, args: Namespace) -> None:
    """Load the suspicious rows that analysts have cleared."""
    reviews = read_table(spark, args.data, "fraud_reviews")
    outcomes = release_cleared(
        Lake(spark, args.lake), build_warehouse(spark, args), reviews
    )
    outcomes.groupBy("outcome").count().show()


@command(WAREHOUSE_OPTIONS, "--drop")
def setup(spark: SparkSession, args: Namespace) -> None:
    """Create the star schema."""
    warehouse = build_warehouse(spark, args)
    if args.drop:
        warehouse.recreate()
    else:
        warehouse.create()


@command("--lake --new-only", WAREHOUSE_OPTIONS)
def load(spark: SparkSession, args: Namespace) -> int:
    """Load the processed zone into the warehouse. Exits with 1 if any row was unreadable."""
    job = load_new_runs if args.new_only else load_processed_zone
    report = job(Lake(spark, args.lake), build_warehouse(spark, args))
    print(report)
    return 1 if report.unread_rows or report.unreadable_files else 0


@command("--files --pattern", WAREHOUSE_OPTIONS)
def load_files(spark: SparkSession, args: Namespace) -> int:
    """Load CSV files of screened rows into the warehouse. Exits with 1 if any file failed."""
    files = from_folder(spark, args.files, args.pattern or PROCESSED_FILE_GLOB)
    outcomes = load_processed_files(files, build_warehouse(spark, args))
    failures = outcomes.filter("outcome <> 'ok'")
    failures.show(truncate=False)
    return 0 if failures.isEmpty() else 1


@command("--input --lake", WAREHOUSE_OPTIONS, RULE_OPTIONS)
def run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, screen and load raw batches, then reconcile row counts."""
    raw_df = read_declared(spark, args.input, RAW_TRANSACTION)
    outcomes = run_pipeline(
        raw_df,
        Lake(spark, args.lake),
        build_warehouse(spark, args),
        build_fraud_rules(args),
    )
    outcomes.groupBy("fate").count().show()


@command("--data", WAREHOUSE_OPTIONS)
def merge_companies(spark: SparkSession, args: Namespace) -> None:
    """Merge company master data into the merchant dimension."""
    companies = read_table(spark, args.data, "companies")
    merge_company_register(build_warehouse(spark, args), companies).groupBy(
        "action"
    ).count().show()


@command("--input", WAREHOUSE_OPTIONS)
def merge_states(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw batches into the table of current payment states."""
    raw_df = read_declared(spark, args.input, RAW_TRANSACTION)
    upsert_payment_states(build_warehouse(spark, args), clean(raw_df))


def _get_published_star(spark: SparkSession) -> PublishedStar:
    database = configured_database(spark)
    if database is None:
        raise SystemExit(f"set {JDBC_SETTINGS}.url to the relational database")
    return PublishedStar(database)


@command(WAREHOUSE_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the warehouse to the relational database named in the Spark settings."""
    print(_get_published_star(spark).publish(build_warehouse(spark, args)))


@command()
def reset_database(spark: SparkSession, args: Namespace) -> None:
    """Drop the star schema in the configured JDBC database and recreate it with empty tables."""
    _get_published_star(spark).reset()


@command("--data --output")
def export_registers(spark: SparkSession, args: Namespace) -> None:
    """Export users, companies and payment methods as CSV."""
    tables = {
        name: read_table(spark, args.data, name) for name in exports.MASTER_TABLES
    }
    exports.export_tables(spark, tables, args.output)


@command("--lake --output --batch")
def export_zones(spark: SparkSession, args: Namespace) -> None:
    """Export the processed and suspicious zones as one CSV file per batch and zone."""
    exports.export_zones(Lake(spark, args.lake), args.output, args.batch)


@command("--data --model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the fraud classifier on all reviewed payments and save it to a new directory."""
    reviews = read_table(spark, args.data, "fraud_reviews")
    classifier.train(read_payments_with_parties(spark, args.data), reviews).save(
        args.model
    )


@command("--data --model --output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score all payments with a saved classifier and write to a new Parquet directory."""
    scores = classifier.score(read_payments_with_parties(spark, args.data), args.model)
    scores.write.parquet(args.output)


@command("name --data --save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query. Use `list` to see the available queries."""
    result = catalog.get_all_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
