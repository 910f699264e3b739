"""Corpus table loading and fold assignment for train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.schemas import require_columns

# Required columns for each table. Extra columns are allowed.
CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` and check its required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, CORPUS_TABLES[name], f"reading {name}")
    return df


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for documents in `fold`, based on the CRC-32 of `doc_id` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
