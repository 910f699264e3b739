"""JSON serialization and deserialization of alert topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from paysieve.functions.dates import parse_timestamp
from paysieve.schemas import (
    ALERT_MESSAGE,
    ARRIVAL_ORDER,
    LONG,
    MONEY,
    TEXT,
    TIME,
    TRANSACTION_COLUMNS,
    build_schema,
)

TOPIC = "suspicious_transactions"

PUBLISHED_MESSAGE = build_schema(ALERT_MESSAGE, topic=TEXT, batch_id=TEXT, row_seq=LONG)

ALERT = build_schema(
    transaction_id=TEXT,
    message_id=LONG,
    user_id=LONG,
    published_at=TIME,
    suspicion_reason=TEXT,
    amount=MONEY,
    currency=TEXT,
    payment_time=TIME,
)

# Parse fields as variants, because typed fields would silently coerce between 7 and "7".
_PAYLOAD_FIELDS = (
    "transaction_id",
    "suspicion_reason",
    "amount",
    "currency",
    "timestamp",
)
_ENVELOPE_SCHEMA = build_schema(
    alert=build_schema(**dict.fromkeys(_PAYLOAD_FIELDS, VariantType())), malformed=TEXT
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# The parser rejects numbers over 1,000 digits. Truncated to 300, they parse but still overflow.
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+"?)|(\d{300})\d++'


def encode_alerts(suspicious_df: DataFrame) -> DataFrame:
    """Encode each suspicious row as a message with its lineage, topic, user key and JSON payload."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    payload = F.to_json(F.struct(*TRANSACTION_COLUMNS, "suspicion_reason"), options)
    topic = F.lit(TOPIC).alias("topic")
    return suspicious_df.select(
        *ARRIVAL_ORDER, topic, "user_id", payload.alias("payload")
    )


def _extract_payload_field(name: str, type_pattern: str, sql_type: str) -> Column:
    field_path = f"_json.alert.{name}"
    is_valid_field = (
        f"_is_complete AND schema_of_variant({field_path}) RLIKE '^({type_pattern})'"
    )
    return F.expr(
        f"IF({is_valid_field}, try_variant_get({field_path}, '$', '{sql_type}'), NULL)"
    )


def decode_alerts(messages_df: DataFrame) -> DataFrame:
    """Parse the payload into its `ALERT` columns and add an `is_valid` flag.

    A field is null if it is missing or has the wrong type, or if the payload is not a single
    well-formed JSON object. A message is valid if it has a transaction ID and a suspicion reason.
    """
    # Spark's parser ignores trailing content after the first value. Only a single well-formed
    # value parses both inside an object and as the only element of an array.
    wrapped_json = F.concat(F.lit('{"alert":'), "_text", F.lit("}"))
    is_complete = (
        "_json.malformed IS NULL AND json_array_length(concat('[', _text, ']')) = 1"
    )
    fields = {
        "transaction_id": _extract_payload_field("transaction_id", "STRING", "string"),
        "suspicion_reason": _extract_payload_field(
            "suspicion_reason", "STRING", "string"
        ),
        "amount": _extract_payload_field(
            "amount", "BIGINT|DECIMAL|DOUBLE", MONEY.simpleString()
        ),
        "currency": _extract_payload_field("currency", "STRING", "string"),
        "payment_time": parse_timestamp(
            _extract_payload_field("timestamp", "STRING", "string")
        ),
    }
    return (
        messages_df.withColumn(
            "_text", F.regexp_replace("payload", _STRING_OR_LONG_NUMBER, "$1$2")
        )
        .withColumn(
            "_json", F.from_json(wrapped_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_is_complete", F.expr(is_complete))
        .withColumns(fields)
        .withColumn(
            "is_valid", F.isnotnull("transaction_id") & F.isnotnull("suspicion_reason")
        )
        .drop("_text", "_json", "_is_complete")
    )
