"""Cleaning and fraud rules, tested on hand-written rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysieve.schemas import MissingColumnsError
from paysieve.screening import cleaning
from paysieve.screening.rules import FraudRules, Rule, label, screen, split
from paysieve.sources.tables import read_raw
from tests.support import column, make_raw_df, collect_sorted

HIGH_AMOUNT = "Monto inusualmente alto"
MANY_ATTEMPTS = "Múltiples intentos fallidos"
SECURITY = "Declinada por violación de seguridad"
INTERNATIONAL = "Internacional de alto valor"
FREQUENT = "Patrón anómalo (alta frecuencia de usuario)"


def test_cleaning_normalizes_values_without_trimming(spark):
    dirty_row = {
        "amount": "-1500.00",
        "status": " APPROVED",
        "category": "EDUCACIÓN",
        "country": "perú",
        "currency": None,
        "payment_provider": "vELORA",
        "ip_address": None,
        "three_ds_verified": None,
        "is_international": None,
    }
    row = cleaning.clean(make_raw_df(spark, dirty_row)).first()
    assert {name: row[name] for name in dirty_row} == {
        "amount": Decimal("1500.00"),
        "status": " approved",
        "category": "educación",
        "country": "PERÚ",
        "currency": None,
        "payment_provider": "vELORA",
        "ip_address": "Unknown",
        "three_ds_verified": False,
        "is_international": True,
    }
    assert (row.timestamp, row.settlement_date) == (
        datetime(2025, 12, 1, 12),
        date(2025, 12, 2),
    )


def test_deduplication_keeps_first_occurrence_per_batch(spark):
    raw_df = make_raw_df(
        spark,
        {"transaction_id": "A"},
        {"transaction_id": "A", "timestamp": "2020-01-01 00:00:00"},
        {"transaction_id": "a"},
        {"transaction_id": None},
        {"transaction_id": None},
        {"transaction_id": "A", "batch_id": "later"},
    )
    assert column(cleaning.clean(raw_df), "row_seq") == [1, 3, 4, 6]
    assert collect_sorted(
        cleaning.get_payments_with_duplicate_counts(raw_df), "row_seq", "copies"
    ) == [(1, 3), (3, 1)]


def test_later_duplicate_does_not_replace_row_with_invalid_timestamp(spark):
    raw_df = make_raw_df(
        spark,
        {"transaction_id": "A", "timestamp": "2025-11-31 10:00:00"},
        {"transaction_id": "A"},
        {"timestamp": None, "settlement_date": "2026-02-30"},
    )
    assert collect_sorted(cleaning.clean(raw_df), "row_seq", "settlement_date") == [
        (3, None)
    ]
    assert collect_sorted(
        cleaning.get_quarantined_rows(cleaning.triage(raw_df)),
        "timestamp",
        "quarantine_reason",
    ) == [("2025-11-31 10:00:00", "bad_timestamp")]
    assert cleaning.payments(raw_df).isEmpty()


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = cleaning.clean(read_raw(spark, awkward_dir))
    assert collect_sorted(cleaning.clean(clean_df)) == collect_sorted(clean_df)


def test_cleaning_allows_missing_case_normalized_columns(spark):
    raw_df = make_raw_df(spark, {}).drop(
        *cleaning.LOWERCASE_COLUMNS, *cleaning.UPPERCASE_COLUMNS
    )
    assert cleaning.clean(raw_df).columns == raw_df.columns


def test_thresholds_are_exclusive_and_last_matching_rule_takes_precedence(spark):
    stolen_card = {"status": "declined", "response_message": "Card STOLEN"}
    cases = [
        ({"amount": "1000.00", "is_international": True}, None),
        ({"amount": "1000.01"}, HIGH_AMOUNT),
        ({"amount": "-1500.00"}, HIGH_AMOUNT),
        ({"amount": None, "attempt_number": None, "status": None}, None),
        ({"attempt_number": 3}, None),
        ({"attempt_number": 4, "amount": 2000}, MANY_ATTEMPTS),
        ({"status": "DECLINED", "response_message": "LOST CARD"}, SECURITY),
        ({"status": "declined", "response_message": "see\nantifraud"}, SECURITY),
        ({"status": "declined", "response_message": "lost  card"}, None),
        ({"status": "declined", "response_message": None}, None),
        ({"response_message": "fraud"}, None),
        ({**stolen_card, "attempt_number": 4, "amount": 2000}, SECURITY),
        ({**stolen_card, "amount": 2000, "is_international": True}, INTERNATIONAL),
        ({"amount": 2000, "is_international": None}, INTERNATIONAL),
    ]
    labelled_df = screen(make_raw_df(spark, *[row for row, _ in cases]))
    assert column(labelled_df, "suspicion_reason") == [reason for _, reason in cases]


@pytest.mark.usefixtures("either_plan")
def test_frequency_counts_clean_rows_per_user_and_batch(spark):
    raw_df = make_raw_df(
        spark,
        *[{"user_id": 1, "amount": 2000}] * 6,
        *[{"user_id": 2}] * 5,
        *[{"user_id": 3}] * 4,
        *[{"user_id": 3, "transaction_id": "twice"}] * 2,
        *[{"user_id": 4}] * 5,
        {"user_id": 4, "timestamp": "never"},
        *[{"user_id": 5}, {"user_id": 5, "batch_id": "other"}] * 3,
        *[{"user_id": None}] * 6,
    )
    for labelled_df in (screen(raw_df), label(cleaning.clean(raw_df))):
        suspicious_df = split(labelled_df).suspicious
        assert (
            collect_sorted(suspicious_df, "user_id", "suspicion_reason")
            == [(1, FREQUENT)] * 6
        )


def test_thresholds_keywords_and_extra_rules_are_configurable(spark):
    rules = FraudRules(
        amount_threshold=Decimal("10.50"),
        attempt_threshold=1,
        security_keywords=("A.B",),
        extra=(Rule("tablet", "On a tablet", F.col("device_type") == "tablet"),),
    )
    raw_df = make_raw_df(
        spark,
        {"amount": "10.51"},
        {"attempt_number": 2},
        {"status": "declined", "response_message": "a.b"},
        {"status": "declined", "response_message": "axb fraud"},
        {"amount": 99, "device_type": "Tablet"},
    )
    reasons = column(screen(raw_df, rules), "suspicion_reason")
    assert reasons == [HIGH_AMOUNT, MANY_ATTEMPTS, SECURITY, None, "On a tablet"]


def test_only_suspicious_output_has_reason_column(spark):
    raw_df = make_raw_df(spark, {}, {"amount": 2000})
    normal_df, suspicious_df = split(screen(raw_df))
    assert normal_df.columns == raw_df.columns
    assert suspicious_df.columns == [*raw_df.columns, "suspicion_reason"]


def test_missing_rule_column_raises(spark, tmp_path):
    incomplete_df = make_raw_df(spark, {}).drop("attempt_number")
    with pytest.raises(MissingColumnsError, match="attempt_number"):
        screen(incomplete_df)
    incomplete_df.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    with pytest.raises(MissingColumnsError, match="attempt_number"):
        read_raw(spark, str(tmp_path))
