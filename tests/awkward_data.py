"""Small input tables covering ties, nulls, skewed keys and edge-case strings.

All data is synthetic, including the names, card numbers and corrupted values.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from typing import Any

Table = list[dict[str, Any]]

EMOJI = "\U0001f600"

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "NA",
    "null",
    "00",
    'say "hi", twice ""',
    '"',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "both\r\nends\r\n",
    "lone\rreturn",
    "\ttab",
    "#comment",
    f"emoji {EMOJI} ñ",
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-11-31 10:00:00",
    "2025-12-01 24:00:00",
    "2025-12-01 10:00:60",
    "2025-12-01T10:00:00",
    "2025-12-01 10:00:00\n",
    " 2025-12-01 10:00:00",
    "2025-12-01 10:00:00.5",
    "2025-12-1 10:00:00",
    "0000-01-01 00:00:00",
]

# Payments cluster around these timestamps. The last one falls in New York's DST gap.
PEAK_TIMESTAMPS = [
    datetime(2025, 10, 20, 9),
    datetime(2025, 12, 24, 12),
    datetime(2025, 12, 31, 23, 55),
    datetime(2026, 1, 2, 8),
    datetime(2026, 3, 8, 2, 10),
]
BOUNDARY_SECONDS = [0, 0, 1, 29, 30, 59, 60, 61, 599, 600, 601, 1800, 1801, 3600, 3601]

BATCH_IDS = [
    "20251201_000000",
    "20251231_235959",
    "20260101_000000",
    "007",
    "odd/name=é",
    "",
]


class _RandomDataGenerator(random.Random):
    def mostly(
        self, common: list[Any], rare: list[Any], rare_probability: float = 0.08
    ) -> Any:
        return self.choice(
            [*rare, None] if self.random() < rare_probability else common
        )

    def moment(self) -> datetime:
        return self.choice(PEAK_TIMESTAMPS) + timedelta(
            seconds=self.choice(BOUNDARY_SECONDS)
        )

    def user(self) -> int | None:
        return self.mostly([1] * 20 + list(range(2, 40)), [-5, 2**62], 0.04)

    def transaction_id(self) -> str | None:
        number = self.randrange(3000)
        variant_ids = [
            f"txn-{number}",
            f" TXN{number} ",
            f"TXN{number:030d}",
            f"TXN{number:08d} ",
        ]
        malformed_ids = ["TXN" + "9" * 19, "TXN", f"TXN{number}\n", "X" * 51, ""]
        common_ids = [f"TXN{number:08d}"] * 9 + ["TXN00000063"]
        return self.mostly(common_ids, [*variant_ids, *malformed_ids, "TXN" + "9" * 18])


def _generate_transaction(rng: _RandomDataGenerator) -> dict[str, Any]:
    user_id, paid_at = rng.user(), rng.moment()
    amounts = ["10.00"] * 4 + [
        "0.00",
        "5.00",
        "12.50",
        f"{rng.randrange(1, 9000) / 100:.2f}",
    ]
    outliers = [
        "1000.00",
        "1000.01",
        "-1500.00",
        "2000.01",
        "-10.00",
        "9999999999.99",
        "700.00",
    ]
    responses = ["Fine", "No funds"] * 4 + ["antiFRAUD"]
    host_octet = (user_id or 0) % 40 // 2 + rng.choice([0] * 12 + [1])
    return {
        "transaction_id": rng.transaction_id(),
        "user_id": user_id,
        "merchant_id": rng.mostly([1] * 10 + list(range(2, 16)), [99], 0.04),
        "amount": rng.mostly(amounts, outliers),
        "currency": rng.mostly(
            ["MXN", "MXN", "mxn", "USD", "PEN"], ["MXN ", "usd", ""]
        ),
        "status": rng.mostly(
            ["approved", "APPROVED", "declined", "Declined"], [" approved"]
        ),
        "timestamp": rng.mostly([f"{paid_at:%Y-%m-%d %H:%M:%S}"], INVALID_TIMESTAMPS),
        "payment_method": rng.mostly(
            ["credit_card", "Debit_Card", "ewallet"], ["m" * 101, ""]
        ),
        "payment_provider": rng.mostly(
            ["Velora", None], ["Velora ", "velora", ""], 0.2
        ),
        "country": rng.mostly(
            ["MX", "mx", "MX", "PE"], ["US", "perú", "México", EMOJI * 5]
        ),
        "response_code": rng.mostly(
            ["00", "05", "51"], ["0", "c" * 10, "c" * 10 + " "]
        ),
        "response_message": rng.mostly(responses, EDGE_CASE_STRINGS, 0.3),
        "fee_percentage": rng.mostly(
            ["2.50", "3.50", "3.00", "0.00"], ["3.51", "-2.50"]
        ),
        "transaction_fee": rng.mostly(
            ["0.25", "0.13", "0.31", "0.00"], ["-100000000.00"]
        ),
        "net_amount": rng.mostly(["9.75", "4.87", "9.68", "0.00"], ["99999999.99"]),
        "device_type": rng.mostly(["mobile", "MOBILE", "api"], ["TELÉFONO", "d" * 51]),
        "ip_address": rng.mostly(
            [f"192.0.2.{host_octet}", "198.51.100.1"], ["", "Unknown"]
        ),
        "user_agent": rng.mostly(["API/1.0", "Test/1.0"], EDGE_CASE_STRINGS, 0.3),
        "attempt_number": rng.mostly([1, 1, 1, 2, 3], [4, 5]),
        "processing_time_ms": rng.mostly([rng.randrange(3000)], [-1, 2**31 - 1]),
        "three_ds_verified": rng.choice([True, False, None]),
        "installments": rng.mostly([1], [3]),
        "category": rng.mostly(["retail", "Retail", "travel"], ["", "EDUCACIÓN"]),
        "is_international": rng.mostly([False, False, True], []),
        "settlement_date": rng.mostly(
            [f"{paid_at + timedelta(days=rng.randrange(-1, 4)):%Y-%m-%d}", None],
            ["2026-02-30", "2026-1-05", "2026-01-05 ", ""],
        ),
    }


def _generate_raw_transactions(rng: _RandomDataGenerator) -> Table:
    """Generate skewed batches: one with a third of the rows, some with edge-case IDs, many tiny."""
    batch_ids = [BATCH_IDS[0]] * 300 + BATCH_IDS[1:] * 40
    batch_ids += [
        f"{2025 + n % 2}1105_00{n // 60:02d}{n % 60:02d}" for n in range(80)
    ] * 5
    row_counts = dict.fromkeys(batch_ids, 0)
    rows = []
    for batch_id in batch_ids:
        row_counts[batch_id] += 1
        rows.append(
            {
                **_generate_transaction(rng),
                "batch_id": batch_id,
                "row_seq": row_counts[batch_id],
            }
        )
    resent = rng.sample(rows, 30)
    rows += [
        {**row, "batch_id": "resent", "row_seq": 2**40 + n}
        for n, row in enumerate(resent)
    ]
    rng.shuffle(rows)
    return rows


def _generate_alert_messages(rng: _RandomDataGenerator) -> Table:
    invalid_amounts = ["12.5", 1e10, 1e300, {"amount": 1}]
    messages = []
    for message_id in range(400):
        common_ids = [f"A{rng.randrange(300)}"] * 4 + ["A0"]
        fields = {
            "transaction_id": rng.mostly(common_ids, [7, "", ["A1"]]),
            "suspicion_reason": rng.mostly(
                ["Patrón anómalo", "Monto alto"], [True, ""]
            ),
            "amount": rng.mostly([12.5, 3, -4.25, 0.125], invalid_amounts, 0.2),
            "currency": rng.mostly(["MXN"], [484, *EDGE_CASE_STRINGS], 0.2),
            "timestamp": rng.mostly(
                [f"{rng.moment():%Y-%m-%d %H:%M:%S}"], INVALID_TIMESTAMPS[:-1]
            ),
            "relay": {"transaction_id": "nested", "amount": 99},
        }
        text = json.dumps({name: fields[name] for name in rng.sample(list(fields), 6)})
        malformed = [
            text[:-1],
            text + " x",
            text + text,
            f"[{text}]",
            "{}",
            "",
            "ping",
            text.upper(),
        ]
        published_at = rng.moment() + timedelta(milliseconds=rng.choice([0, 0, 1, 999]))
        payload = rng.mostly([text, f" {text}\n"], malformed, 0.15)
        envelope = {
            "message_id": message_id,
            "user_id": rng.user(),
            "published_at": published_at,
        }
        messages.append({**envelope, "payload": payload})
    messages += rng.sample(messages, 40)
    rng.shuffle(messages)
    return messages


def _generate_account(rng: _RandomDataGenerator, user_id: int) -> dict[str, Any]:
    return {
        "user_id": user_id,
        "first_name": rng.choice(EDGE_CASE_STRINGS),
        "postal_code": rng.choice(["00123", None]),
        "date_of_birth": rng.choice([date(1970, 1, 1), date(1500, 2, 28), None]),
        "last_login": rng.moment() + timedelta(microseconds=rng.randrange(3)),
        "country": rng.choice(["MX", "mx", "PE", None]),
        "address": rng.choice([*EDGE_CASE_STRINGS, None]),
        "registration_date": rng.mostly([rng.moment()], []),
        "account_status": rng.choice(["active", "active", "SUSPENDED", None]),
        "kyc_level": rng.choice(
            ["none", "BASIC", "intermediate", "advanced", "basic ", None]
        ),
        "kyc_verified": rng.choice([True, False, None]),
        "transaction_limit_daily": rng.choice(
            [-1, 10, 20, 500, 1000, 9999, 10000, 99999, None]
        ),
        "risk_score": rng.choice(["0.00", "88.10", None]),
        "referral_code": rng.choice(["abcdéfghijk", "ab", "", None]),
    }


def _generate_company(rng: _RandomDataGenerator, merchant_id: int) -> dict[str, Any]:
    return {
        "merchant_id": merchant_id,
        "company_name": rng.choice(["Tienda", EMOJI * 300, "", None]),
        "legal_name": rng.choice(
            ["Uno s.a.", "Dos SxAx", "Tres INC.", "LTDA", "Inc. ", None]
        ),
        "tax_id": rng.choice(["ab-cd-ef-gh-ij", "123", None]),
        "address": rng.choice([*EDGE_CASE_STRINGS, None]),
        "category": rng.choice(["retail", "Retail", "a.b", None]),
        "subcategory": rng.choice(
            ["retail_1", "retail_0", "retail_12", "aXb_3", "a.b_9", None]
        ),
        "company_size": rng.choice(
            ["micro", "MICRO", "small", "large", "startup", None]
        ),
        "registration_date": rng.mostly([rng.moment()], []),
        "merchant_status": rng.choice(["active", "Active", "suspended", None]),
        "kyc_verified": rng.choice([True, False, None]),
        "commission_rate": rng.choice(["3.50", "5.00", "5.01", "1.50", None]),
        "settlement_frequency": rng.choice(
            ["daily", "WEEKLY", "biweekly", "yearly", None]
        ),
        "monthly_volume": rng.choice(["100.00", "99.99", "1000.00", "10000.00", None]),
        "monthly_transactions": rng.choice([1, 9, 10, 99, 100, None]),
    }


def _generate_payment_method(
    rng: _RandomDataGenerator, method_id: int
) -> dict[str, Any]:
    expiry_dates = ["01/26", "02/26", "03/26", "02/28", "13/26", "1/26", "x", None]
    return {
        "payment_method_id": method_id,
        "user_id": rng.user(),
        "payment_type": rng.mostly(
            ["credit_card", "DEBIT_CARD", "ewallet", "bank_transfer"], []
        ),
        "provider": rng.choice(["Velora", "Velora ", "Ánima", None]),
        "masked_details": rng.choice(["****0042", "****42", "0000111122220042", None]),
        "last_four_digits": rng.choice(["0042", "42", "990042", "", None]),
        "status": rng.choice(["active", "Expired", "BLOCKED", None]),
        "is_default": rng.choice([True, False, None]),
        "registration_date": rng.mostly([rng.moment()], []),
        "expiry_date": rng.choice(expiry_dates),
        "transactions_count": rng.choice([0, 7, 2**31 - 1, None]),
        "total_amount_processed": rng.choice(["9999999999.99", "0.01", None]),
        "country": rng.choice(["MX", "mx", None]),
    }


def generate_edge_case_tables(seed: int) -> dict[str, Table]:
    """Generate every input table except the delivered files, which are tested separately."""
    rng = _RandomDataGenerator(seed)
    transactions = _generate_raw_transactions(rng)
    reviewed_ids = [
        row["transaction_id"] or "unknown" for row in rng.sample(transactions, 25)
    ]
    fx_quotes = [
        ("MXN", 2025, 12, 24),
        ("MXN", 2026, 1, 1),
        ("PEN", 2026, 1, 1),
        ("USD", 2025, 1, 1),
    ]
    accounts = [_generate_account(rng, user_id) for user_id in range(1, 36)]
    accounts[0]["transaction_limit_daily"] = 100
    return {
        "raw_transactions": transactions,
        "alert_messages": _generate_alert_messages(rng),
        "fraud_reviews": [
            {
                "review_id": review_id,
                "transaction_id": rng.choice(reviewed_ids),
                "reviewed_at": rng.choice(PEAK_TIMESTAMPS[:2]),
                "is_fraud": rng.choice([True, False, False, None]),
            }
            for review_id in range(60)
        ],
        "user_accounts": accounts,
        "companies": [
            _generate_company(rng, merchant_id)
            for merchant_id in [*range(1, 14), *range(20, 60)]
        ],
        "payment_methods": [
            _generate_payment_method(rng, method_id) for method_id in range(300)
        ],
        "fx_rates": [
            {
                "currency": currency,
                "rate_date": date(*ymd),
                "usd_rate": f"0.{ymd[2]:02d}5500",
            }
            for currency, *ymd in fx_quotes
        ],
        "provider_catalog": [
            {"payment_provider": "Velora", "payment_method": "credit_card"}
        ],
        "response_catalog": [
            {"status": "approved", "response_code": "00", "response_message": "Fine"},
            {
                "status": "declined",
                "response_code": "05",
                "response_message": "No funds",
            },
            {
                "status": "declined",
                "response_code": "05",
                "response_message": "antiFRAUD",
            },
        ],
    }
