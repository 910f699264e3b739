"""Schemas for the input tables and for transactions at each stage of the data lake."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], required_by: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of the named columns."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{required_by} needs the missing columns {', '.join(missing)}"
        )


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields, with `columns` overriding or extending `base`."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields of `schema`."""
    return StructType([schema[name] for name in names])


TRANSACTION = build_schema(
    transaction_id=TEXT,
    user_id=LONG,
    merchant_id=LONG,
    amount=MONEY,
    currency=TEXT,
    status=TEXT,
    timestamp=TEXT,
    payment_method=TEXT,
    payment_provider=TEXT,
    country=TEXT,
    response_code=TEXT,
    response_message=TEXT,
    fee_percentage=MONEY,
    transaction_fee=MONEY,
    net_amount=MONEY,
    device_type=TEXT,
    ip_address=TEXT,
    user_agent=TEXT,
    attempt_number=INT,
    processing_time_ms=INT,
    three_ds_verified=FLAG,
    installments=INT,
    category=TEXT,
    is_international=FLAG,
    settlement_date=TEXT,
)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)

# A row's ingestion batch and its position in that batch. Together they uniquely identify the row.
ARRIVAL_ORDER = ("batch_id", "row_seq")

RAW_TRANSACTION = build_schema(TRANSACTION, batch_id=TEXT, row_seq=LONG)
CLEAN_TRANSACTION = build_schema(RAW_TRANSACTION, timestamp=TIME, settlement_date=DATE)

LANDING_FILE = build_schema(file_name=TEXT, landed_at=TIME, content=TEXT)
ALERT_MESSAGE = build_schema(
    message_id=LONG, user_id=LONG, published_at=TIME, payload=TEXT
)
FRAUD_REVIEW = build_schema(
    review_id=LONG, transaction_id=TEXT, reviewed_at=TIME, is_fraud=FLAG
)
FX_RATE = build_schema(rate_date=DATE, currency=TEXT, usd_rate=DecimalType(12, 6))
PROVIDER = build_schema(payment_provider=TEXT, payment_method=TEXT)
RESPONSE = build_schema(status=TEXT, response_code=TEXT, response_message=TEXT)

USER_ACCOUNT = build_schema(
    user_id=LONG,
    email=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    phone=TEXT,
    date_of_birth=DATE,
    country=TEXT,
    city=TEXT,
    address=TEXT,
    postal_code=TEXT,
    registration_date=TIME,
    account_status=TEXT,
    kyc_level=TEXT,
    kyc_verified=FLAG,
    transaction_limit_daily=INT,
    preferred_currency=TEXT,
    risk_score=MONEY,
    total_transactions=INT,
    total_volume=MONEY,
    last_login=TIME,
    has_active_card=FLAG,
    payment_methods_count=INT,
    referral_code=TEXT,
    is_merchant=FLAG,
    merchant_category=TEXT,
)

COMPANY = build_schema(
    merchant_id=LONG,
    company_name=TEXT,
    legal_name=TEXT,
    tax_id=TEXT,
    email=TEXT,
    phone=TEXT,
    website=TEXT,
    country=TEXT,
    city=TEXT,
    address=TEXT,
    postal_code=TEXT,
    category=TEXT,
    subcategory=TEXT,
    company_size=TEXT,
    registration_date=TIME,
    merchant_status=TEXT,
    kyc_verified=FLAG,
    pci_compliant=FLAG,
    commission_rate=MONEY,
    settlement_frequency=TEXT,
    preferred_currency=TEXT,
    monthly_volume=MONEY,
    monthly_transactions=INT,
    average_ticket=MONEY,
    chargeback_rate=MONEY,
    risk_score=MONEY,
    has_api_integration=FLAG,
    accepted_payment_methods=INT,
    last_transaction_date=DATE,
    account_manager=TEXT,
    contract_type=TEXT,
)

PAYMENT_METHOD = build_schema(
    payment_method_id=LONG,
    user_id=LONG,
    payment_type=TEXT,
    provider=TEXT,
    masked_details=TEXT,
    last_four_digits=TEXT,
    token=TEXT,
    status=TEXT,
    is_default=FLAG,
    registration_date=TIME,
    expiry_date=TEXT,
    last_used=TIME,
    transactions_count=INT,
    total_amount_processed=MONEY,
    verification_status=TEXT,
    country=TEXT,
    issuer_bank=TEXT,
    billing_address=TEXT,
    cvv_verified=FLAG,
    three_ds_enabled=FLAG,
    failed_attempts=INT,
    risk_score=MONEY,
)

INPUT_TABLES = {
    "raw_transactions": RAW_TRANSACTION,
    "landing_files": LANDING_FILE,
    "processed_files": LANDING_FILE,
    "alert_messages": ALERT_MESSAGE,
    "fraud_reviews": FRAUD_REVIEW,
    "user_accounts": USER_ACCOUNT,
    "companies": COMPANY,
    "payment_methods": PAYMENT_METHOD,
    "fx_rates": FX_RATE,
    "provider_catalog": PROVIDER,
    "response_catalog": RESPONSE,
}
