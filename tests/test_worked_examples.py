"""Boundary tests that run queries on small synthetic inputs and check hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from paysieve.catalog import get_all_queries
from tests.support import make_raw_records, write_tables

NOON = datetime(2025, 12, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as a set of tuples."""

    def run_query(query_name: str, columns: str, raw=(), **tables) -> set[tuple]:
        data_dir = write_tables(
            tmp_path, raw_transactions=make_raw_records(raw), **tables
        )
        result_rows = (
            get_all_queries()[query_name](spark, data_dir)
            .select(*columns.split())
            .collect()
        )
        assert len(result_rows) == len(set(result_rows))
        return set(map(tuple, result_rows))

    return run_query


def rows(columns: str, *values: tuple, **shared) -> list[dict]:
    return [dict(zip(columns.split(), row), **shared) for row in values]


def methods(columns: str, *values: tuple, **shared) -> list[dict]:
    rows_with_ids = [(n, *row) for n, row in enumerate(values, 1)]
    return rows(f"payment_method_id {columns}", *rows_with_ids, **shared)


def make_payment_timeline(columns: str, *values: tuple) -> list[dict]:
    """Build one user's payments from (transaction ID, seconds after noon, *column values)."""
    timestamped_rows = [
        (txn_id, str(NOON + timedelta(seconds=offset)), *rest)
        for txn_id, offset, *rest in values
    ]
    return rows(f"transaction_id timestamp {columns}", *timestamped_rows, user_id=1)


def test_method_distribution_skips_nulls_and_breaks_ties_by_code_point(run):
    method_rows = methods(
        "country status", ("mx", None), ("MX", None), ("PE", None), ("PE", "active")
    )
    columns = "attribute value methods position"
    assert run("payment_method_distribution", columns, payment_methods=method_rows) == {
        ("country", "PE", 2, 1),
        ("country", "MX", 1, 2),
        ("country", "mx", 1, 3),
        ("status", "active", 1, 1),
    }


def test_providers_are_ranked_within_case_sensitive_payment_types(run):
    wallets = [("ewallet", "a"), ("ewallet", "Z"), ("ewallet", None), ("EWALLET", "a")]
    method_rows = methods(
        "payment_type provider", *wallets, ("debit_card", "a"), ("debit_card", "a")
    )
    assert run(
        "providers_by_type",
        "payment_type provider position",
        payment_methods=method_rows,
    ) == {
        ("ewallet", "Z", 1),
        ("ewallet", "a", 2),
        ("debit_card", "a", 1),
    }


def test_method_totals_ignore_nulls(run):
    values = [(True, 1, "0.10"), (None, 2, None), (True, None, "0.25")]
    method_rows = methods(
        "is_default transactions_count total_amount_processed", *values
    )
    assert run("payment_method_totals", "*", payment_methods=method_rows) == {
        (3, 2, 1.5, D("0.35"))
    }


def test_masking_keeps_last_four_characters_and_skips_wallets(run):
    method_rows = methods(
        "payment_type last_four_digits masked_details",
        ("credit_card", "1234", "****1234"),
        ("DEBIT_CARD", "123456", "****123456"),
        ("bank_transfer", "12", None),
        ("credit_card", None, "****"),
        ("credit_card", None, None),
        ("ewallet", "1234", "someone@example.com"),
    )
    actual = run(
        "mask_payment_details",
        "payment_method_id new_details",
        payment_methods=method_rows,
    )
    assert actual == {(2, "****3456"), (3, "****12"), (4, None)}


def test_card_may_be_marked_expired_during_expiry_month(run):
    cards = [
        ("01/26", "ACTIVE"),
        ("02/26", "expired"),
        ("02/28", "expired"),
        ("13/26", "active"),
    ]
    method_rows = methods(
        "expiry_date status", *cards, ("1/26", "active"), payment_type="credit_card"
    )
    columns = "payment_method_id expires_on is_expired status_conflict"
    assert run("card_expiry", columns, payment_methods=method_rows) == {
        (1, date(2026, 1, 31), True, True),
        (2, date(2026, 2, 28), False, False),
        (3, date(2028, 2, 29), False, True),
        (4, None, None, None),
        (5, None, None, None),
    }


def test_payment_matches_latest_instrument_as_of_payment_time(run):
    registrations = [
        ("V", NOON),
        ("V", NOON),
        ("V", NOON + timedelta(seconds=1)),
        (None, NOON),
    ]
    shared_fields = {"user_id": 1, "payment_type": "CREDIT_CARD"}
    method_rows = methods("provider registration_date", *registrations, **shared_fields)
    payments = make_payment_timeline(
        "payment_provider", *zip("ABCD", [-1, 0, 9, 9], ["V", "V", None, "v"])
    )
    columns = "transaction_id payment_method_id"
    actual = run(
        "match_payment_instruments", columns, payments, payment_methods=method_rows
    )
    assert actual == {("A", None), ("B", 2), ("C", 4), ("D", None)}


def test_kyc_daily_limit_ranges_are_inclusive(run):
    accounts = rows(
        "user_id kyc_level transaction_limit_daily kyc_verified",
        *[(1, "none", 500, False), (2, "none", 501, True), (3, "BASIC", 9_999, True)],
        *[(4, "basic", 10_000, True), (5, "intermediate", 10_000, None)],
        *[(6, "advanced", 100_000, True), (7, "gold", 500, True)],
    )
    assert run(
        "kyc_tier_audit", "user_id limit_ok verified_ok", user_accounts=accounts
    ) == {
        (2, False, False),
        (4, False, True),
        (5, True, False),
        (6, False, True),
        (7, False, False),
    }


def test_merchant_tier_ranges_scale_to_one_tenth_unless_active(run):
    companies = rows(
        "merchant_id company_size merchant_status monthly_volume monthly_transactions",
        *[
            (1, "micro", "active", "10000.00", 99),
            (2, "micro", "active", "10000.01", 100),
        ],
        *[(3, "micro", None, "100.00", 9), (4, "micro", "suspended", "1000.00", 10)],
        *[
            (5, "medium", "ACTIVE", "100000.00", 1_000),
            (6, "large", "active", "500000.00", 5_000),
        ],
        commission_rate="3.50",
    )
    columns = "merchant_id volume_ok count_ok commission_ok"
    assert run("merchant_tier_audit", columns, companies=companies) == {
        (2, False, False, True),
        (4, True, False, True),
        (6, True, True, False),
    }


def test_inactive_merchant_activity_scales_to_one_tenth_rounded_half_up(run):
    declined = {"status": "declined", "timestamp": "2026-01-01 00:00:00"}
    payments = [{"amount": "0.10"}, {"amount": "-0.15"}, declined, {"merchant_id": 2}]
    assert run("merchant_activity", "*", payments, companies=[{"merchant_id": 1}]) == {
        (1, date(2025, 12, 1), 2, D("0.25"), 0, D("0.03"), D("0.13")),
        (1, date(2026, 1, 1), 0, 0, 0, 0, 0),
    }


def test_master_text_is_truncated_before_hyphens_are_removed(run):
    accounts = rows("user_id address referral_code", (1, "a\r\nb\nc\rd", "abcdefghij"))
    companies = rows(
        "merchant_id tax_id legal_name subcategory",
        (1, "ab-cd-ef-gh-ij", "Casa ltda", "food_9"),
        (2, None, "CasaInc.", "food_10"),
        category="food",
    )
    assert run(
        "normalize_master_text", "*", user_accounts=accounts, companies=companies
    ) == {
        ("user", 1, "a, b, c\rd", "ABCDEFGH", None, None),
        ("company", 1, None, "ABCDEFGH", "LTDA", 9),
        ("company", 2, None, None, None, None),
    }


def test_usd_conversion_uses_as_of_rate_and_rounds_half_up(run):
    quotes = [
        (date(2025, 11, 1), "9"),
        (date(2025, 11, 28), "0.5"),
        (date(2025, 12, 2), "9"),
    ]
    rates = rows("rate_date usd_rate", *quotes, currency="MXN")
    payments = rows(
        "currency amount",
        ("mxn", "2000.00"),
        ("MXN", "2000.01"),
        ("USD", 5),
        ("PEN", 1),
    )
    assert run(
        "convert_to_usd", "rate_date amount_usd high_amount", payments, fx_rates=rates
    ) == {
        (date(2025, 11, 28), D("1000.00"), False),
        (date(2025, 11, 28), D("1000.01"), True),
        (None, 5, False),
        (None, None, None),
    }


def test_biweekly_periods_extend_before_and_after_anchor_and_weeks_start_monday(run):
    companies = rows(
        "merchant_id settlement_frequency", (1, "Biweekly"), (2, "weekly"), (3, None)
    )
    biweekly_rows = [
        (1, "2025-11-02"),
        (1, "2025-11-03"),
        (1, "2025-11-16"),
        (1, "2025-11-31"),
    ]
    payments = rows(
        "merchant_id settlement_date",
        *biweekly_rows,
        (2, "2025-12-07"),
        (3, "2025-12-31"),
    )
    columns = "merchant_id period_start payments running_net"
    assert run("merchant_settlements", columns, payments, companies=companies) == {
        (1, date(2025, 10, 20), 1, D("9.70")),
        (1, date(2025, 11, 3), 2, D("29.10")),
        (2, date(2025, 12, 1), 1, D("9.70")),
        (3, date(2025, 12, 1), 1, D("9.70")),
    }


def test_approved_payments_settle_after_one_or_two_days(run):
    approved = [
        ("approved", day) for day in ("2025-12-01", "2025-12-03", "2025-12-04", "soon")
    ]
    payments = rows(
        "status settlement_date", *approved, (None, None), ("declined", "2025-11-30")
    )
    assert run("settlement_lag", "approved lag_days on_schedule", payments) == {
        (True, 0, False),
        (True, 2, True),
        (True, 3, False),
        (True, None, False),
        (False, None, True),
        (False, -1, False),
    }


def test_consistency_audit_reports_each_violated_rule(run):
    raw = [
        {"installments": 3, "attempt_number": None},
        {"payment_method": "ewallet"},
        {"status": None, "attempt_number": 2, "installments": 2},
        {"device_type": "API", "user_agent": None},
    ]
    catalogs = {
        "provider_catalog": rows(
            "payment_provider payment_method", ("Velora", "credit_card")
        ),
        "response_catalog": rows(
            "status response_code response_message",
            ("approved", "00", "Payment accepted"),
        ),
    }
    assert run("consistency_audit", "row_seq rule", raw, **catalogs) == {
        *[(2, "provider"), (2, "three_ds"), (4, "api_agent")],
        *[(3, "code"), (3, "message"), (3, "retry"), (3, "installments")],
    }


def test_usd_is_international_except_in_us(run):
    valid = [("mx", "mxn", False), ("US", "USD", False), (None, "USD", True)]
    invalid = [("MX", "USD", False), ("MX", "BRL", False), ("MX", None, None)]
    raw = rows("country currency is_international", *valid, *invalid)
    assert run("currency_flag_audit", "row_seq currency_ok flag_ok", raw) == {
        (4, True, False),
        (5, False, True),
        (6, False, False),
    }


def test_transaction_id_gaps_ignore_unparseable_ids(run):
    ids = [
        "TXN00000001",
        " txn-2 ",
        "TXN4",
        "TXN00000004",
        "TX5",
        "TXN9",
        None,
        f"TXN{10**18}",
    ]
    assert run("transaction_id_gaps", "*", rows("transaction_id", *zip(ids))) == {
        (3, 3, 1),
        (5, 8, 4),
    }


def test_country_hops_are_detected_within_one_hour(run):
    locations = [
        ("A", 0, "MX"),
        ("B", 0, "mx"),
        ("C", 9, None),
        ("D", 3600, "BR"),
        ("E", 7201, "PE"),
    ]
    payments = make_payment_timeline("country", *locations)
    assert run("country_hops", "transaction_id previous_id gap_seconds", payments) == {
        ("D", "B", 3600)
    }


def test_double_charges_are_detected_within_60_seconds(run):
    payments = make_payment_timeline(
        "amount", ("A", 0, 5), ("B", 0, -5), ("C", 1, 6), ("D", 60, 5), ("E", 121, 5)
    )
    actual = run("double_charges", "transaction_id previous_id gap_seconds", payments)
    assert actual == {("B", "A", 0), ("D", "B", 60)}


def test_decline_streak_requires_four_declines_and_ends_on_null_status(run):
    statuses = [
        *["declined"] * 3,
        None,
        *["Declined"] * 4,
        "approved",
        *["declined"] * 5,
    ]
    payments = make_payment_timeline(
        "status", *[(f"T{n:02d}", n, status) for n, status in enumerate(statuses)]
    )
    actual = run(
        "decline_streaks", "first_id declines merchants then_approved", payments
    )
    assert actual == {("T04", 4, 1, True), ("T09", 5, 1, False)}


def test_velocity_window_covers_current_and_preceding_59_seconds(run):
    payments = make_payment_timeline("", *zip("ABCDEFG", [0, 0, 1, 2, 59, 59, 60]))
    actual = run(
        "rolling_user_velocity", "transaction_id burst_payments burst_amount", payments
    )
    assert actual == {("E", 6, 60), ("F", 6, 60)}


def test_outliers_are_strictly_above_upper_iqr_fence(run):
    # With nine amounts, Q1 and Q3 are the third and seventh values, so the fence is 7 + 3 * 4.
    payments = rows("amount", *zip([1, 2, 3, 4, 5, 6, 7, "19.00", "19.01"]))
    assert run("amount_outliers", "amount q1 q3 fence", payments) == {
        (D("19.01"), 3, 7, 19)
    }


def test_risk_propagates_between_user_and_merchant_with_same_id(run):
    reviews = rows(
        "review_id transaction_id reviewed_at is_fraud", (1, "TXN00000001", NOON, True)
    )
    raw = [{}, {"user_id": 1}]
    scores = dict(
        run("fraud_risk_propagation", "node_type score", raw, fraud_reviews=reviews)
    )
    # Two iterations map user score u to 0.15 + 0.85² u and merchant score m to 0.1275 + 0.85² m.
    geometric_sum = (1 - 0.85**10) / (1 - 0.85**2)
    assert scores == pytest.approx(
        {"user": 0.15 * geometric_sum + 0.85**10, "merchant": 0.1275 * geometric_sum}
    )
