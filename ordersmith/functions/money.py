"""Money rounding that matches half-to-even rounding of a scaled double.

Amounts are doubles rounded after each step: ``r2(x) = rint(x * 100) / 100``.
Spark's ``round`` rounds half up and ``bround`` rounds the decimal value, so
neither gives the same answer as rounding the scaled double to the nearest
even integer, which is what ``rint`` does. Sums are carried as integer cents so
that their result does not depend on the order in which partitions add up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled_round(x: Column, scale: int) -> Column:
    return F.rint(x * F.lit(float(scale))) / F.lit(float(scale))


def r2(x: Column) -> Column:
    """Round a double to cents, ties to even on the scaled value."""
    return _scaled_round(x.cast("double"), 100)


def r4(x: Column) -> Column:
    """Round a double to four places, ties to even on the scaled value."""
    return _scaled_round(x.cast("double"), 10_000)


def cents(x: Column) -> Column:
    """Whole cents of an amount, as a long; null stays null."""
    return F.rint(x.cast("double") * F.lit(100.0)).cast("long")


def from_cents(c: Column) -> Column:
    """Currency units, as a double, of a whole number of cents."""
    return c.cast("double") / F.lit(100.0)
