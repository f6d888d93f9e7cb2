"""Derived order fields as native column expressions.

Each helper returns a ``Column`` so that the whole computation stays inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.hashing import stable_hash
from ordersmith.functions.money import r2

# Epoch seconds of 2025-01-01T00:00:00Z, the origin of derived order times.
ORDER_TIME_ORIGIN = 1_735_689_600

# Payment methods, indexed by H('payment', order_id, customer_id) mod 4.
PAYMENT_METHODS = ("card", "paypal", "bank_transfer", "cash_on_delivery")

# Orders whose gross before discount reaches this amount ship for free.
FREE_SHIPPING_GROSS = 300.0
# Otherwise shipping is a base fee plus a fee per item.
SHIPPING_BASE_FEE = 4.99
SHIPPING_PER_ITEM = 0.5

# Signup precedes the first order by 30 + H('signup', customer_id) mod 720 days.
SIGNUP_MIN_GAP_DAYS = 30
SIGNUP_GAP_SPREAD_DAYS = 720

# White space as Unicode's White_Space property plus the separators U+001C-U+001F.
_WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = r"(?U)" + _WS_CLASS + "+"
_WS_ENDS = r"(?U)^" + _WS_CLASS + "+|" + _WS_CLASS + "+$"

# ISO 8601 date-time with optional fraction and a Z or +-HH:MM offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def _floor_div(x: Column, n: int) -> Column:
    """Exact floor division of a non-negative long by a positive constant."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def order_timestamp(order_id: Column, customer_id: Column) -> Column:
    """Deterministic order time in 2025 from the order and customer ids."""
    s = stable_hash("order_ts", order_id, customer_id)
    days = F.pmod(s, F.lit(365))
    hours = F.pmod(_floor_div(s, 365), F.lit(24))
    minutes = F.pmod(_floor_div(s, 1000), F.lit(60))
    seconds = F.lit(ORDER_TIME_ORIGIN) + days * 86_400 + hours * 3_600 + minutes * 60
    return F.timestamp_seconds(seconds)


def signup_gap_days(customer_id: Column) -> Column:
    """Days between signup and first order, 30 to 749."""
    gap = F.lit(SIGNUP_MIN_GAP_DAYS) + F.pmod(
        stable_hash("signup", customer_id), F.lit(SIGNUP_GAP_SPREAD_DAYS)
    )
    return gap.cast("int")


def payment_details(order_id: Column, customer_id: Column) -> Column:
    """``struct(payment_method, payment_status, transaction_id)`` for an order."""
    methods = F.array(*[F.lit(m) for m in PAYMENT_METHODS])
    index = F.pmod(stable_hash("payment", order_id, customer_id), F.lit(len(PAYMENT_METHODS)))
    txn = F.pmod(stable_hash("txn", order_id), F.lit(100_000_000))
    return F.struct(
        F.element_at(methods, (index + 1).cast("int")).alias("payment_method"),
        F.lit("paid").alias("payment_status"),
        F.format_string("TXN-%08d", txn).alias("transaction_id"),
    )


def shipping_cost(total_items: Column, gross_amount: Column) -> Column:
    """Free from a gross of 300, else a base fee plus 0.50 per item."""
    fee = r2(F.lit(SHIPPING_BASE_FEE) + F.lit(SHIPPING_PER_ITEM) * total_items.cast("double"))
    return F.when(gross_amount >= F.lit(FREE_SHIPPING_GROSS), F.lit(0.0)).otherwise(fee)


def collapse_whitespace(*parts: Column) -> Column:
    """Join parts with a space (null as empty), collapse white-space runs, trim."""
    joined = F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])
    return F.trim(F.regexp_replace(joined, _WS_RUN, " "))


def strip_whitespace(text: Column) -> Column:
    """Remove white space at both ends only; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WS_ENDS, "")


def lower_email(email: Column) -> Column:
    """Lower-case e-mail, null as empty, nothing trimmed."""
    return F.lower(F.coalesce(email, F.lit("")))


def email_domain(email: Column) -> Column:
    """Text after the last '@', or the whole address when it has none."""
    return F.substring_index(email, "@", -1)


def iso_instant(text: Column) -> Column:
    """Instant of a strict ISO 8601 date-time, or null if it is not one."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def iso_date(text: Column) -> Column:
    """Date of a strict ``YYYY-MM-DD`` text, or null if it is not a real date."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
