"""Column expressions: rounding, stable hashing and the derived order fields."""

from ordersmith.functions.money import cents, from_cents, r2, r4
from ordersmith.functions.hashing import stable_hash
from ordersmith.functions.derive import (
    PAYMENT_METHODS,
    collapse_whitespace,
    email_domain,
    iso_date,
    iso_instant,
    lower_email,
    order_timestamp,
    payment_details,
    shipping_cost,
    signup_gap_days,
    strip_whitespace,
)

__all__ = [
    "PAYMENT_METHODS",
    "cents",
    "collapse_whitespace",
    "email_domain",
    "from_cents",
    "iso_date",
    "iso_instant",
    "lower_email",
    "order_timestamp",
    "payment_details",
    "r2",
    "r4",
    "shipping_cost",
    "signup_gap_days",
    "stable_hash",
    "strip_whitespace",
]
