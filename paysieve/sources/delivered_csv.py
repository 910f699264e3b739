"""Parse transaction CSV files delivered by gateways, each with its own header.

Spark's CSV reader applies one column order to all files and does not number records. Delivered files
can have reordered, extra or missing columns, and their record order decides which duplicate is kept.
They are therefore parsed with regular expressions and mapped by header name, all in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructField

from paysieve.execution import checkpoint, written
from paysieve.functions.dates import parse_timestamp
from paysieve.functions.logic import first_match
from paysieve.operators.joins import broadcast_if_small
from paysieve.operators.sequences import LastValue, RunningTotal, look_back
from paysieve.schemas import ARRIVAL_ORDER, FLAG, TRANSACTION, TRANSACTION_COLUMNS
from paysieve.sources.folders import matching

TRANSACTION_FILES = "transactions_*.csv"

# A field is an optional quoted part followed by anything up to a comma or line end. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'

# A record cannot start at a leading byte-order mark, an empty line or the end of the file.
_RECORD_PATTERN = (
    r"(?!\A\x{FEFF}|\r?\n|\z)" + f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)

# A line that starts inside a quoted field is matched with an opening quote prepended.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+\z'
_ENDS_IN_QUOTES_PATTERN = (
    rf"\A(?:(?!{_UNCLOSED_FIELD_PATTERN}){_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}"
)

_MAPPED_COLUMNS = (*TRANSACTION_COLUMNS, *ARRIVAL_ORDER)

# Consecutive lines per chunk. Each chunk is numbered from a single summary row.
_STRETCH_LINES = 1024


class CsvFiles(NamedTuple):
    """Parsed headers and records of delivered CSV files.

    `headers` has each `file_name` with its `header` and `header_ok`, which is true if the header
    contains every transaction column exactly once. `records` has the records of files with a valid
    header, with their fields as strings. `row_seq` numbers a file's records from 1. `is_ragged` flags
    a record whose field count differs from the header's, so its column values are unreliable.
    `stated_batch_id` and `stated_row_seq` hold the file's own `batch_id` and `row_seq`, if present.
    """

    headers: DataFrame
    records: DataFrame


def from_contents(files: DataFrame, pattern: str = TRANSACTION_FILES) -> CsvFiles:
    """Parse the files matching `pattern` from a DataFrame of `file_name` and `content`.

    Records are repartitioned across the cluster before their fields are parsed.
    """
    like_pattern = pattern.translate(
        str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_"})
    )
    matched_files = files.filter(F.col("file_name").like(like_pattern))
    headers = _with_header(
        matched_files, F.regexp_extract("content", _RECORD_PATTERN, 0)
    )
    records = (
        _with_column_positions(headers, "content")
        .select(
            "*",
            F.posexplode(_extract_all(F.col("content"), _RECORD_PATTERN, 0)).alias(
                "row_seq", "record"
            ),
        )
        .drop("content")
        .repartition("file_name", F.expr("row_seq div 1000"))
    )
    return CsvFiles(
        headers.select("file_name", "header", "header_ok"),
        _map_fields_to_columns(records),
    )


def from_folder(
    spark: SparkSession, folder: str, pattern: str = TRANSACTION_FILES
) -> CsvFiles:
    """Parse files in `folder` matching `pattern`, including empty ones. A missing folder yields none."""
    return from_paths(spark, matching(spark, f"{_escape_glob(folder)}/{pattern}"))


def from_paths(spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
    """Parse files with unique names, reading by line so that large files are split across tasks."""
    file_names = F.split(
        F.lit("/".join(path.rpartition("/")[2] for path in paths)), "/"
    )
    files = spark.range(1).select(
        F.explode(F.array_remove(file_names, "")).alias("file_name")
    )
    if not paths:
        return from_contents(files.withColumn("content", F.lit("")))
    records = _assemble_records(
        spark.read.text([*map(_escape_glob, paths)], lineSep="\n")
    )
    first_records = files.join(records.filter("row_seq = 0"), "file_name", "left")
    headers = checkpoint(_with_header(first_records, F.coalesce("record", F.lit(""))))
    records = records.join(
        broadcast_if_small(_with_column_positions(headers)), "file_name"
    )
    return CsvFiles(
        headers.select("file_name", "header", "header_ok"),
        _map_fields_to_columns(records),
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _assemble_records(text: DataFrame) -> DataFrame:
    """Assemble text lines into CSV records, returning `file_name`, `row_seq` and `record`.

    Lines are numbered in their existing partitions. Only the text of multiline records is shuffled.
    """
    ends_in_quotes = F.col("line").rlike(_ENDS_IN_QUOTES_PATTERN)
    stays_in_quotes = F.concat(F.lit('"'), "line").rlike(_ENDS_IN_QUOTES_PATTERN)
    lines = text.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
        "value IN ('', '\\r') AS is_empty",
    ).withColumns({"ends_within": ends_in_quotes, "stays_within": stays_in_quotes})
    lines = written(lines, compression="zstd")
    lines = lines.withColumn("stretch", F.expr(f"place div {_STRETCH_LINES}"))
    skipped_count_sql = (
        "size(filter(concat(continuing, blank), earlier -> earlier <= place))"
    )
    numbered_lines = (
        lines.join(
            broadcast_if_small(_summarize_line_chunks(lines.drop("line"))),
            ["file_name", "block", "stretch"],
        )
        .filter("NOT array_contains(blank, place)")
        .withColumn(
            "row_seq", F.expr(f"begun + place - first_place - {skipped_count_sql}")
        )
    )
    is_multiline = F.expr("ends_within OR array_contains(continuing, place)")
    concat_lines_sql = "array_join(sort_array(collect_list(struct(block, place, line))).line, '\\n') AS line"
    multiline_records = written(
        numbered_lines.filter(is_multiline)
        .groupBy("file_name", "row_seq")
        .agg(F.expr(concat_lines_sql))
    )
    records = (
        numbered_lines.filter(~is_multiline)
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    record_sql = (
        r"IF(endswith(line, '\r'), regexp_replace(line, r'\r\z', ''), line) AS record"
    )
    return records.selectExpr("file_name", "row_seq", record_sql)


def _summarize_line_chunks(lines: DataFrame) -> DataFrame:
    """Return each chunk's record offset (`begun`) and the positions of its continuation and blank lines.

    A line either sets the quote state regardless of its starting state, preserves it or toggles it.
    The state is therefore derived from the last line that set it and the number of toggles since.
    """
    known_state_sql = "IF(ends_within = stays_within, int(ends_within) + flips, NULL)"
    starts_unquoted_sql = "(coalesce(settled, 0) + flips) % 2 = 0"
    is_blank_sql = f"{starts_unquoted_sql} AND is_empty"
    line_states = look_back(
        lines,
        ["file_name"],
        ["block", "place"],
        {"flips": RunningTotal(F.expr("int(ends_within AND NOT stays_within)"))},
        {"settled": LastValue(F.expr(known_state_sql))},
        {
            "begun": RunningTotal(
                F.expr(f"int({starts_unquoted_sql} AND NOT ({is_blank_sql}))")
            )
        },
    )
    return line_states.groupBy("file_name", "block", "stretch").agg(
        F.expr("min(place) AS first_place"),
        F.expr("min(begun) AS begun"),
        F.expr(f"collect_list(IF({starts_unquoted_sql}, NULL, place)) AS continuing"),
        F.expr(f"collect_list(IF({is_blank_sql}, place, NULL)) AS blank"),
    )


def _extract_all(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_fields(record: Column) -> Column:
    """Split a record into unquoted field values. Empty fields become null."""
    return F.transform(
        _extract_all(F.concat(F.lit(","), record), f",({_FIELD_PATTERN})", 1),
        _unquote_field,
    )


def _with_header(files: DataFrame, first_record: Column) -> DataFrame:
    expected_columns = F.lit(list(TRANSACTION_COLUMNS))
    matched_columns = F.filter(
        "header", lambda name: F.array_contains(expected_columns, name)
    )
    headers = files.withColumn("header", _parse_fields(first_record))
    return headers.withColumn(
        "header_ok", F.sort_array(matched_columns) == F.sort_array(expected_columns)
    )


def _with_column_positions(headers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return files with a valid header, with its field count (`width`) and mapped column indexes (`places`)."""
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in _MAPPED_COLUMNS
    )
    layout_exprs = ["size(header) AS width", f"array({positions_sql}) AS places"]
    return headers.filter("header_ok").selectExpr(
        "file_name", *extra_columns, *layout_exprs
    )


def _map_fields_to_columns(records: DataFrame) -> DataFrame:
    field_exprs = {
        name: f"get(fields, places[{i}])" for i, name in enumerate(_MAPPED_COLUMNS)
    }
    has_batch_id_sql = f"places[{_MAPPED_COLUMNS.index('batch_id')}] >= 0"
    parsed_records = records.filter("row_seq > 0").withColumn(
        "fields", _parse_fields(F.col("record"))
    )
    return parsed_records.selectExpr(
        "file_name",
        "bigint(row_seq) AS row_seq",
        "size(fields) <> width AS is_ragged",
        "IF(size(fields) <> width, record, NULL) AS ragged_text",
        *[f"{field_exprs[name]} AS {name}" for name in TRANSACTION_COLUMNS],
        f"IF({has_batch_id_sql}, coalesce({field_exprs['batch_id']}, ''), NULL) AS stated_batch_id",
        f"try_cast({field_exprs['row_seq']} AS bigint) AS stated_row_seq",
    )


def get_well_formed_records(records: DataFrame) -> DataFrame:
    """Return `file_name`, `row_seq` and the uncast transaction columns of records with the right field count."""
    return records.filter("NOT is_ragged").select(
        "file_name", "row_seq", *TRANSACTION_COLUMNS
    )


def get_rejected_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return invalid headers (as record 0) and records with the wrong field count, with `reason` and `text`."""
    invalid_headers = headers.filter("NOT header_ok").selectExpr(
        "file_name",
        "0L AS row_seq",
        "'bad_header' AS reason",
        "array_join(header, ',', '') AS text",
    )
    malformed_records = records.filter("is_ragged").selectExpr(
        "file_name", "row_seq", "'bad_record' AS reason", "ragged_text AS text"
    )
    return invalid_headers.unionByName(malformed_records)


def _parse_number_sql(field: StructField) -> str:
    """Build SQL that parses a plain decimal number, yielding null unless it fits the field's type exactly."""
    name = field.name
    sql_type = field.dataType.simpleString()
    if isinstance(field.dataType, DecimalType):
        fraction_pattern = f"[0-9]{{1,{field.dataType.scale}}}0*"
        value_sql = name
    else:
        fraction_pattern = "0+"
        value_sql = f"substring_index({name}, '.', 1)"
    return rf"IF({name} RLIKE r'\A-?[0-9]+(\.{fraction_pattern})?\z', try_cast({value_sql} AS {sql_type}), NULL)"


_NUMERIC_PARSE_EXPRS = {
    f.name: _parse_number_sql(f)
    for f in TRANSACTION
    if isinstance(f.dataType, NumericType)
}


def first_invalid_column() -> Column:
    """Return the name of a record's first unparseable timestamp or numeric column, or null if none."""
    is_invalid_timestamp = (
        F.isnotnull("timestamp") & parse_timestamp("timestamp").isNull()
    )
    invalid_number_cases = [
        (F.expr(f"{name} IS NOT NULL AND {parse_sql} IS NULL"), name)
        for name, parse_sql in _NUMERIC_PARSE_EXPRS.items()
    ]
    return first_match([(is_invalid_timestamp, "timestamp"), *invalid_number_cases])


def as_raw_batches(records: DataFrame, keep_arrival_order: bool = False) -> DataFrame:
    """Convert string records to raw transactions, treating each file as one batch.

    With `keep_arrival_order`, a record that has its own `batch_id` and `row_seq` keeps them instead.
    A flag is false if it equals `False` (case-insensitive), and true for any other text.
    """
    flag_exprs = {
        f.name: f"lower({f.name}) <> 'false'" for f in TRANSACTION if f.dataType == FLAG
    }
    parse_exprs = {**_NUMERIC_PARSE_EXPRS, **flag_exprs}
    select_exprs = [
        f"{parse_exprs.get(name, name)} AS {name}" for name in TRANSACTION_COLUMNS
    ]
    use_source_order_sql = f"{keep_arrival_order} AND stated_batch_id IS NOT NULL AND stated_row_seq IS NOT NULL"
    return records.selectExpr(
        *select_exprs,
        f"IF({use_source_order_sql}, stated_batch_id, file_name) AS batch_id",
        f"IF({use_source_order_sql}, stated_row_seq, row_seq) AS row_seq",
    )
