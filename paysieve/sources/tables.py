"""Read input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.schemas import INPUT_TABLES, require_columns


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with `schema`, failing if a column is missing.

    By default Spark fills a missing column with nulls, and a fraud rule never fires on nulls.
    """
    df = spark.read.parquet(path)
    require_columns(df, schema.names, f"reading {path}")
    return df if df.schema == schema else spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from the file or folder `<data_dir>/<name>.parquet`."""
    return read_declared(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction batches in `data_dir`."""
    return read_table(spark, data_dir, "raw_transactions")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, and cast them to its types."""
    require_columns(df, schema.names, "the declared schema")
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
