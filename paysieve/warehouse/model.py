"""Star schema definition, used to derive row constraints, Parquet schemas and database DDL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, DecimalType, StructType

from paysieve.schemas import DATE, FLAG, INT, LONG, TEXT, TIME, build_schema

STORED_MONEY = DecimalType(10, 2)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `max_length` is measured in code points."""

    name: str
    kind: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table, the columns that identify its rows, and the number the warehouse gives them."""

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...]
    surrogate_key: str | None = None

    @property
    def schema(self) -> StructType:
        return build_schema(**{field.name: field.kind for field in self.fields})

    @property
    def key(self) -> str:
        """The primary key column, which facts use to reference a dimension."""
        return self.surrogate_key or self.natural_key[0]

    @property
    def max_key_bytes(self) -> int:
        """The maximum size of a natural key in bytes, allowing four bytes per code point."""
        return sum(
            8 + 4 * (f.max_length or 0)
            for f in self.fields
            if f.name in self.natural_key
        )

    @property
    def nullable(self) -> list[str]:
        return [field.name for field in self.fields if not field.required]


DIM_TIME = Table(
    "dim_time",
    (
        Field("time_key", INT, required=True),
        Field("full_timestamp", TIME, required=True),
        Field("date", DATE, required=True),
        Field("year", INT, required=True),
        Field("quarter", INT, required=True),
        Field("month", INT, required=True),
        Field("day", INT, required=True),
        Field("hour", INT, required=True),
        Field("day_of_week", INT, required=True),
    ),
    natural_key=("time_key",),
)

DIM_USERS = Table(
    "dim_users",
    (
        Field("user_key", LONG, required=True),
        Field("user_id", LONG, required=True),
        Field("country", TEXT, max_length=5),
        Field("device_type", TEXT, max_length=50),
    ),
    natural_key=("user_id",),
    surrogate_key="user_key",
)

MERCHANT_NAME = Field("merchant_name", TEXT, max_length=255)

DIM_MERCHANTS = Table(
    "dim_merchants",
    (
        Field("merchant_key", LONG, required=True),
        Field("merchant_id", LONG, required=True),
        MERCHANT_NAME,
        Field("category", TEXT, max_length=100),
    ),
    natural_key=("merchant_id",),
    surrogate_key="merchant_key",
)

DIM_PAYMENT_METHODS = Table(
    "dim_payment_methods",
    (
        Field("payment_method_key", LONG, required=True),
        Field("payment_method", TEXT, required=True, max_length=100),
        Field("payment_provider", TEXT, max_length=100),
    ),
    natural_key=("payment_method", "payment_provider"),
    surrogate_key="payment_method_key",
)

FACTS = Table(
    "fact_transactions",
    (
        Field("transaction_id", TEXT, required=True, max_length=50),
        Field("time_key", INT, required=True),
        Field("user_key", LONG, required=True),
        Field("merchant_key", LONG, required=True),
        Field("payment_method_key", LONG, required=True),
        Field("amount", STORED_MONEY, required=True),
        Field("transaction_fee", STORED_MONEY),
        Field("net_amount", STORED_MONEY),
        Field("installments", INT),
        Field("processing_time_ms", INT),
        Field("attempt_number", INT),
        Field("status", TEXT, max_length=50),
        Field("response_code", TEXT, max_length=10),
        Field("response_message", TEXT, max_length=255),
        Field("is_international", FLAG),
    ),
    natural_key=("transaction_id",),
)

# Dimensions that need a surrogate key lookup. The time key is derived from the timestamp.
KEYED_DIMENSIONS = (DIM_USERS, DIM_MERCHANTS, DIM_PAYMENT_METHODS)
DIMENSIONS = (DIM_TIME, *KEYED_DIMENSIONS)

# Listed in load order, so a fact is never written before its dimension rows.
STAR = (*DIMENSIONS, FACTS)

# Quarantine table. The full rows remain in the lake, identified by batch_id and row_seq.
REJECTS = Table(
    "rejected_rows",
    (
        Field("batch_id", TEXT, required=True),
        Field("row_seq", LONG, required=True),
        Field("column_name", TEXT, required=True),
        Field("violation", TEXT, required=True),
        Field("transaction_id", TEXT),
    ),
    natural_key=("batch_id", "row_seq", "column_name"),
)

# Incremental load state: the last fully loaded lake run, plus any earlier runs still pending.
LOADED_RUN = Table(
    "loaded_run", (Field("run", LONG, required=True),), natural_key=("run",)
)
