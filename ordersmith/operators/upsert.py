"""Keyed upsert (insert new keys, overwrite existing ones, delete none) and its preview.

``target LEFT ANTI JOIN source`` keeps the rows the source does not replace; the
union with the source gives the merged table. Both sides are hash-partitioned
on the key once, and the result is written to a new location, never over the
table it was read from. Applying the same source twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows for their keys, target rows for every other key."""
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_counts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """One row: rows_sent, rows_before, inserted, updated, rows_after."""
    hits = source.select(key).join(target.select(key, F.lit(1).alias("__hit")), key, "left")
    sent = hits.agg(
        F.count(F.lit(1)).alias("rows_sent"),
        F.count(F.when(F.col("__hit").isNull(), F.lit(1))).alias("inserted"),
        F.count("__hit").alias("updated"),
    )
    before = target.agg(F.count(F.lit(1)).alias("rows_before"))
    return sent.crossJoin(before).select(
        "rows_sent", "rows_before", (F.col("rows_before") + F.col("inserted")).alias("rows_after"), "inserted", "updated"
    )


def upsert_preview(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per source key: 'insert', 'update' (with the differing columns, in table
    order) or 'same'. Values are compared null-safely in the target's types."""
    old = target.select(key, F.struct(*columns).alias("old"), F.lit(True).alias("__present"))
    joined = source.select(key, *columns).join(old, key, "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    action = (
        F.when(F.col("__present").isNull(), F.lit("insert"))
        .when(F.size(diffs) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        key,
        action.alias("action"),
        F.when(action == "update", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
