"""Snapshot bookkeeping and comparisons of the raw tables.

Snapshot listings are group-bys on the snapshot columns: one row per snapshot.
Comparisons of two snapshots reduce each side to one row per id first (a
partially aggregated group-by), then full-outer-join the two on id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.sources.tables import RAW_TABLES, NoDataError, read_table

# Fields compared between user snapshots, in reporting order.
USER_FIELDS = ("firstName", "lastName", "email", "username", "address")

SNAPSHOT_INVENTORY_SQL = """
SELECT table_name, dataset, snapshot_ts, rows, distinct_ids, min_record_pos, max_record_pos FROM (
  SELECT 'products' AS table_name, '' AS dataset, snapshot_ts, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
         min(record_pos) AS min_record_pos, max(record_pos) AS max_record_pos FROM products GROUP BY snapshot_ts
  UNION ALL
  SELECT 'users', '', snapshot_ts, count(*), count(DISTINCT id), min(record_pos), max(record_pos) FROM users GROUP BY snapshot_ts
  UNION ALL
  SELECT 'carts', '', snapshot_ts, count(*), count(DISTINCT id), min(record_pos), max(record_pos) FROM carts GROUP BY snapshot_ts
  UNION ALL
  SELECT 'order_docs', dataset, generated_at, count(*), count(DISTINCT order_id), min(record_pos), max(record_pos)
  FROM order_docs GROUP BY dataset, generated_at
)
"""

LATEST_SNAPSHOTS_SQL = """
WITH s AS (
  SELECT 'products' AS table_name, snapshot_ts, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM products GROUP BY 2
  UNION ALL SELECT 'users', snapshot_ts, count(*), count(DISTINCT id) FROM users GROUP BY 2
  UNION ALL SELECT 'carts', snapshot_ts, count(*), count(DISTINCT id) FROM carts GROUP BY 2
)
SELECT table_name, max(snapshot_ts) AS snapshot_ts, arg_max(rows, snapshot_ts) AS rows,
       arg_max(distinct_ids, snapshot_ts) AS distinct_ids, count(*) - 1 AS older_snapshots
FROM s GROUP BY table_name
"""


def _per_snapshot(df: DataFrame, table: str, id_col: str, dataset, snapshot) -> DataFrame:
    return df.groupBy(dataset.alias("dataset"), snapshot.alias("snapshot_ts")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(id_col).alias("distinct_ids"),
        F.min("record_pos").alias("min_record_pos"),
        F.max("record_pos").alias("max_record_pos"),
    ).select(F.lit(table).alias("table_name"), "*")


def snapshot_inventory(products: DataFrame, users: DataFrame, carts: DataFrame, docs: DataFrame) -> DataFrame:
    """Every raw snapshot and order dataset with row, id and position counts."""
    parts = [
        _per_snapshot(products, "products", "id", F.lit(""), F.col("snapshot_ts")),
        _per_snapshot(users, "users", "id", F.lit(""), F.col("snapshot_ts")),
        _per_snapshot(carts, "carts", "id", F.lit(""), F.col("snapshot_ts")),
        _per_snapshot(docs, "order_docs", "order_id", F.col("dataset"), F.col("generated_at")),
    ]
    return reduce(DataFrame.unionByName, parts)


def latest_snapshot_summary(raw: DataFrame, table: str) -> DataFrame:
    """The newest snapshot of a raw table with its size and the number of older ones."""
    per = raw.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
    return per.agg(
        F.max_by(F.struct("snapshot_ts", "rows", "distinct_ids"), "snapshot_ts").alias("s"),
        (F.count(F.lit(1)) - 1).alias("older_snapshots"),
    ).select(F.lit(table).alias("table_name"), "s.*", "older_snapshots")


def two_newest(raw: DataFrame) -> tuple:
    """(latest, previous) snapshot times; fails with fewer than two snapshots."""
    times = [r[0] for r in raw.select("snapshot_ts").distinct().orderBy(F.col("snapshot_ts").desc()).limit(2).collect()]
    if len(times) < 2:
        raise NoDataError("fewer than two snapshots to compare")
    return times[0], times[1]


def _one_row_per_id(snapshot: DataFrame, fields: list[str], prefix: str) -> DataFrame:
    return snapshot.groupBy("id").agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.min_by(F.struct(*fields), "record_pos").alias(f"{prefix}v"),
    )


def user_snapshot_changes(users: DataFrame) -> DataFrame:
    """Users added, removed, ambiguous (repeated) or changed between the two newest snapshots."""
    latest, previous = two_newest(users)
    new = _one_row_per_id(users.filter(F.col("snapshot_ts") == F.lit(latest)), list(USER_FIELDS), "new_")
    old = _one_row_per_id(users.filter(F.col("snapshot_ts") == F.lit(previous)), list(USER_FIELDS), "old_")
    joined = new.join(old, "id", "full_outer")
    differing = F.filter(
        F.array(*[
            F.when(~F.col(f"new_v.{f}").eqNullSafe(F.col(f"old_v.{f}")), F.lit(f)) for f in USER_FIELDS
        ]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("old_n").isNull(), F.lit("added"))
        .when(F.col("new_n").isNull(), F.lit("removed"))
        .when((F.col("new_n") > 1) | (F.col("old_n") > 1), F.lit("ambiguous"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    return (
        joined.select("id", change.alias("change"), differing.alias("d"))
        .filter(F.col("change").isNotNull())
        .select(
            "id",
            "change",
            F.when(F.col("change") == "changed", F.col("d")).otherwise(F.array().cast("array<string>")).alias(
                "changed_fields"
            ),
        )
    )


def catalog_price_changes(products: DataFrame) -> DataFrame:
    """Products whose price or discount changed between the two newest catalogue snapshots
    (ids that occur exactly once in each)."""
    latest, previous = two_newest(products)
    fields = ["price", "discountPercentage"]
    new = _one_row_per_id(products.filter(F.col("snapshot_ts") == F.lit(latest)), fields, "new_")
    old = _one_row_per_id(products.filter(F.col("snapshot_ts") == F.lit(previous)), fields, "old_")
    both = new.join(old, "id").filter((F.col("new_n") == 1) & (F.col("old_n") == 1))
    changed = ~F.col("new_v.price").eqNullSafe(F.col("old_v.price")) | ~F.col(
        "new_v.discountPercentage"
    ).eqNullSafe(F.col("old_v.discountPercentage"))
    old_price, new_price = F.col("old_v.price"), F.col("new_v.price")
    pct = F.when(old_price != 0, (new_price - old_price) / old_price * F.lit(100.0))
    return both.filter(changed).select(
        "id",
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        pct.alias("price_change_pct"),
        F.col("old_v.discountPercentage").alias("old_discount"),
        F.col("new_v.discountPercentage").alias("new_discount"),
    )


CATALOG_PRICE_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT snapshot_ts FROM products ORDER BY 1 DESC LIMIT 2),
n AS (SELECT id, count(*) c, any_value(price) price, any_value("discountPercentage") d FROM products
      WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM t) GROUP BY id),
o AS (SELECT id, count(*) c, any_value(price) price, any_value("discountPercentage") d FROM products
      WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM t) GROUP BY id)
SELECT n.id, o.price AS old_price, n.price AS new_price,
       CASE WHEN o.price <> 0 THEN (n.price - o.price) / o.price * 100.0 END AS price_change_pct,
       o.d AS old_discount, n.d AS new_discount
FROM n JOIN o USING (id)
WHERE n.c = 1 AND o.c = 1 AND (n.price IS DISTINCT FROM o.price OR n.d IS DISTINCT FROM o.d)
"""


# Entry points over a folder of tables.


def latest_snapshots_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for table in RAW_TABLES:
        raw = read_table(spark, tables_dir, table)
        if raw.isEmpty():
            raise NoDataError(f"{table} holds no snapshot")
        parts.append(latest_snapshot_summary(raw, table))
    return reduce(DataFrame.unionByName, parts)


def snapshot_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_inventory(*(read_table(spark, tables_dir, t) for t in ("products", "users", "carts", "order_docs")))


def user_snapshot_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_snapshot_changes(read_table(spark, tables_dir, "users"))


def catalog_price_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_price_changes(read_table(spark, tables_dir, "products"))

USER_SNAPSHOT_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT snapshot_ts FROM users ORDER BY 1 DESC LIMIT 2),
n AS (SELECT id, count(*) AS c, arg_min(("firstName", "lastName", email, username, address), record_pos) AS v FROM users
      WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM t) GROUP BY id),
o AS (SELECT id, count(*) AS c, arg_min(("firstName", "lastName", email, username, address), record_pos) AS v FROM users
      WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM t) GROUP BY id),
j AS (
  SELECT coalesce(n.id, o.id) AS id, n.c AS nc, o.c AS oc,
         list_filter([
           CASE WHEN n.v[1] IS DISTINCT FROM o.v[1] THEN 'firstName' END,
           CASE WHEN n.v[2] IS DISTINCT FROM o.v[2] THEN 'lastName' END,
           CASE WHEN n.v[3] IS DISTINCT FROM o.v[3] THEN 'email' END,
           CASE WHEN n.v[4] IS DISTINCT FROM o.v[4] THEN 'username' END,
           CASE WHEN n.v[5] IS DISTINCT FROM o.v[5] THEN 'address' END
         ], lambda x: x IS NOT NULL) AS d
  FROM n FULL OUTER JOIN o ON n.id = o.id
),
c AS (
  SELECT id, d, CASE WHEN oc IS NULL THEN 'added' WHEN nc IS NULL THEN 'removed'
                     WHEN nc > 1 OR oc > 1 THEN 'ambiguous' WHEN len(d) > 0 THEN 'changed' END AS change
  FROM j
)
SELECT id, change, CASE WHEN change = 'changed' THEN d ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM c WHERE change IS NOT NULL
"""
