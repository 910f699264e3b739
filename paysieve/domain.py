"""Business reference data: currencies, payment methods, fee bands and customer tiers."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

# Local currency by country code. All other countries use USD.
HOME_CURRENCIES = {
    "MX": "MXN",
    "BR": "BRL",
    "CO": "COP",
    "AR": "ARS",
    "CL": "CLP",
    "PE": "PEN",
}

# Supported payment methods. Details are masked for all methods except e-wallets.
CARD_METHODS = ("credit_card", "debit_card")
MASKED_METHODS = (*CARD_METHODS, "bank_transfer")
PAYMENT_METHODS = (*MASKED_METHODS, "ewallet")

# User agent sent by API clients.
API_USER_AGENT = "API/1.0"

# Inclusive fee percentage ranges for approved payments, by payment method.
FEE_BANDS = {
    "credit_card": (Decimal("2.5"), Decimal("3.5")),
    "debit_card": (Decimal("2.5"), Decimal("3.5")),
    "bank_transfer": (Decimal("1.0"), Decimal("2.0")),
    "ewallet": (Decimal("3.0"), Decimal("4.5")),
}

# Inclusive range of days to settlement for approved payments.
SETTLEMENT_DAYS = (1, 2)

# Inclusive ranges for an account's daily limit, by KYC level.
KYC_DAILY_LIMITS = {
    "none": (500, 500),
    "basic": (1_000, 9_999),
    "intermediate": (10_000, 49_999),
    "advanced": (50_000, 99_999),
}


class MerchantTier(NamedTuple):
    """Inclusive ranges for an active merchant's monthly metrics and commission percentage."""

    volume: tuple[int, int]
    transactions: tuple[int, int]
    commission: tuple[Decimal, Decimal]


MERCHANT_TIERS = {
    "micro": MerchantTier((1_000, 10_000), (10, 99), (Decimal("3.5"), Decimal("5.0"))),
    "small": MerchantTier(
        (10_000, 100_000), (100, 999), (Decimal("3.5"), Decimal("5.0"))
    ),
    "medium": MerchantTier(
        (100_000, 500_000), (1_000, 4_999), (Decimal("2.5"), Decimal("3.5"))
    ),
    "large": MerchantTier(
        (500_000, 5_000_000), (5_000, 49_999), (Decimal("1.5"), Decimal("2.5"))
    ),
}

# Scaling factor for the volume and transaction count reported by non-active merchants.
INACTIVE_SHARE = Decimal("0.1")

# Legal entity suffixes for company names.
LEGAL_FORMS = ("S.A.", "S.R.L.", "LTDA", "Inc.", "Corp.")
