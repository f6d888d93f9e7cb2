"""Deterministic 32-bit hash used to derive times, payments and jitter.

``H(parts)`` joins the parts' text with ``|``, takes the MD5 of the UTF-8 bytes
and reads the first eight hex digits as an unsigned integer. Integers take their
decimal form. Callers pass only non-null longs and strings: ``concat_ws`` skips
nulls, which would silently change the hashed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(*parts: Column | str | int) -> Column:
    """Unsigned integer from the first 8 hex digits of md5('a|b|...')."""
    cols = []
    for part in parts:
        if isinstance(part, Column):
            cols.append(part.cast("string"))
        else:
            cols.append(F.lit(str(part)))
    digest = F.md5(F.concat_ws("|", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
