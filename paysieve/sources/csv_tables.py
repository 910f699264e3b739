"""CSV reader and writer. Round trips are lossless, except that empty strings become null."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.schemas import TIME

# Escape quotes by doubling instead of with backslashes, disable trimming, and set an explicit line
# separator so that carriage returns inside values are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a lossless CSV writer with a header. Whole-second timestamps omit the fraction."""
    time_cols = {
        f.name: F.col(f.name).cast("string") for f in df.schema if f.dataType == TIME
    }
    return (
        df.withColumns(time_cols)
        .write.format("csv")
        .options(**_CSV_OPTIONS, quoteAll="true")
    )


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for `csv_writer` output that fails if a header or value violates `schema`."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
    )
