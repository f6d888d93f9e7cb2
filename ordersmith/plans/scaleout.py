"""Deterministic scale-out of enriched orders to exactly N synthetic orders.

Row ``i`` of ``spark.range(N)`` copies template ``i div R`` (``R = ceil(N / B)``
for B templates), so replication is in blocks: trailing templates may get no
copy. The new id is ``1,000,001 + i``. Each copy's lines are re-derived with
array higher-order functions inside the row (``transform``/``aggregate``), so
after the one join of generated rows to templates there is no explode and no
re-collection; only signup dates need a per-customer aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import cents, from_cents, order_timestamp, payment_details, r2, shipping_cost, stable_hash
from ordersmith.operators.sequence import dense_sequence
from ordersmith.plans.enrichment import customer_signup_dates, gated_enriched_orders, latest_raw
from ordersmith.sources.tables import read_table

DEFAULT_TARGET_ROWS = 10_000
FIRST_SYNTHETIC_ID = 1_000_001
# Jittered discounts stay within 0..35 percent and move in steps of 0.25.
MAX_DISCOUNT = 35.0
DISCOUNT_STEP = 0.25


class NoTemplatesError(RuntimeError):
    """Raised when there is no enriched order to scale out."""


def dense_cart_sequence(carts: DataFrame) -> DataFrame:
    """Every cart row numbered 0..rows-1 in (snapshot_ts, record_pos) order."""
    return dense_sequence(carts.select("snapshot_ts", "record_pos", "id"), ["snapshot_ts", "record_pos"], "seq")


def replica_plan(templates: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """For each of N synthetic orders: template, replica index, new id, customer.

    ``templates`` are enriched orders with a dense ``order_sequence``."""
    if target_rows <= 0:
        raise ValueError("target_rows must be positive")
    base = templates.select("order_sequence", "order_id", F.col("customer.id").alias("customer_id"))
    count = base.count()
    if count == 0:
        raise NoTemplatesError("no enriched orders to scale out")
    repeats = -(-target_rows // count)
    spark = templates.sparkSession
    generated = spark.range(target_rows).select(
        F.col("id").alias("synthetic_sequence"),
        F.floor(F.col("id") / F.lit(repeats)).cast("long").alias("order_sequence"),
        F.pmod(F.col("id"), F.lit(repeats)).alias("replica_index"),
        (F.col("id") + F.lit(FIRST_SYNTHETIC_ID)).alias("new_order_id"),
    )
    return generated.join(base, "order_sequence").select(
        "synthetic_sequence",
        F.col("order_id").alias("template_order_id"),
        "replica_index",
        F.col("new_order_id").alias("order_id"),
        "customer_id",
    )


def _jittered_quantity(order_id: Column, product_id: Column, replica: Column, quantity: Column) -> Column:
    h = stable_hash("synthetic_qty", order_id, product_id, replica)
    return F.greatest(F.lit(1).cast("long"), quantity + F.pmod(h, F.lit(3)) - F.lit(1))


def _jittered_discount(order_id: Column, product_id: Column, replica: Column, discount: Column) -> Column:
    h = stable_hash("synthetic_discount", order_id, product_id, replica)
    moved = discount + (F.pmod(h, F.lit(5)) - F.lit(2)).cast("double") * F.lit(DISCOUNT_STEP)
    return r2(F.least(F.lit(MAX_DISCOUNT), F.greatest(F.lit(0.0), moved)))


def _line_amounts(price: Column, quantity: Column, discount: Column) -> tuple[Column, Column, Column]:
    gross = r2(r2(price) * quantity)
    discount_amount = r2(gross * (r2(discount) / F.lit(100.0)))
    return gross, discount_amount, r2(gross - discount_amount)


def _copies(plan: DataFrame, templates: DataFrame) -> DataFrame:
    return plan.join(
        templates.select(F.col("order_id").alias("template_order_id"), "customer", "products"),
        "template_order_id",
    )


def synthetic_lines(plan: DataFrame, templates: DataFrame) -> DataFrame:
    """Jittered, repriced lines of every synthetic order."""
    lines = _copies(plan, templates).select(
        "order_id", "replica_index", F.posexplode("products").alias("line_sequence", "p")
    )
    qty = _jittered_quantity(F.col("order_id"), F.col("p.id"), F.col("replica_index"), F.col("p.quantity"))
    disc = _jittered_discount(F.col("order_id"), F.col("p.id"), F.col("replica_index"), F.col("p.discount"))
    gross, discount_amount, net = _line_amounts(F.col("p.price"), qty, disc)
    return lines.select(
        "order_id",
        F.col("line_sequence").cast("int").alias("line_sequence"),
        F.col("p.id").alias("product_id"),
        F.col("p.price").alias("price"),
        qty.alias("quantity"),
        disc.alias("discount"),
        gross.alias("gross_line_amount"),
        discount_amount.alias("discount_amount"),
        net.alias("net_line_amount"),
    )


def build_synthetic_orders(templates: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Exactly ``target_rows`` synthetic order documents.

    Times and signup dates are derived on the narrow plan rows first; the wide
    templates (with their product arrays) are joined once, at the end."""
    plan = replica_plan(templates, target_rows).withColumn(
        "order_timestamp", order_timestamp(F.col("order_id"), F.col("customer_id"))
    )
    signups = customer_signup_dates(plan.select("customer_id", "order_timestamp")).select("customer_id", "signup_date")
    copies = _copies(plan.join(signups, "customer_id", "left"), templates)
    oid, rep = F.col("order_id"), F.col("replica_index")

    def jitter(p: Column) -> Column:
        return F.struct(
            p["id"].alias("id"),
            p["title"].alias("title"),
            p["category"].alias("category"),
            p["price"].alias("price"),
            _jittered_quantity(oid, p["id"], rep, p["quantity"]).alias("quantity"),
            _jittered_discount(oid, p["id"], rep, p["discount"]).alias("discount"),
        )

    items = copies.withColumn("products", F.transform("products", jitter))

    def totals(acc: Column, p: Column) -> Column:
        gross, discount_amount, _ = _line_amounts(p["price"], p["quantity"], p["discount"])
        return F.struct(
            (acc["items"] + p["quantity"]).alias("items"),
            (acc["gross"] + F.coalesce(cents(gross), F.lit(0).cast("long"))).alias("gross"),
            (acc["disc"] + F.coalesce(cents(discount_amount), F.lit(0).cast("long"))).alias("disc"),
        )

    zero = F.struct(
        F.lit(0).cast("long").alias("items"), F.lit(0).cast("long").alias("gross"), F.lit(0).cast("long").alias("disc")
    )
    summed = items.withColumn("t", F.aggregate("products", zero, totals))
    gross = from_cents(F.col("t.gross"))
    return summed.select(
        "synthetic_sequence",
        "replica_index",
        "order_id",
        "order_timestamp",
        F.struct(
            F.col("customer_id").alias("id"),
            F.col("customer.name").alias("name"),
            F.col("customer.email").alias("email"),
            F.col("customer.city").alias("city"),
            F.col("signup_date"),
        ).alias("customer"),
        "products",
        payment_details(oid, F.col("customer_id")).alias("payment_details"),
        shipping_cost(F.col("t.items"), gross).alias("shipping_cost"),
        F.col("t.items").alias("total_items"),
        gross.alias("gross_amount"),
        from_cents(F.col("t.disc")).alias("total_discount_amount"),
        from_cents(F.col("t.gross") - F.col("t.disc")).alias("net_amount"),
    )


def enriched_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders recomputed from the latest raw snapshots (never a stored
    dataset), checkpointed once because the scale-out reads them three times:
    to count them, to plan the copies and to copy their lines."""
    return gated_enriched_orders(*latest_raw(spark, tables_dir)).checkpoint(eager=True)


# Entry points over a folder of tables.


def dense_order_sequence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_cart_sequence(read_table(spark, tables_dir, "carts"))


def replica_plan_query(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    return replica_plan(enriched_templates(spark, tables_dir), target_rows)


def synthetic_lines_query(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    templates = enriched_templates(spark, tables_dir)
    return synthetic_lines(replica_plan(templates, target_rows), templates)


def synthetic_orders_query(spark: SparkSession, tables_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    return build_synthetic_orders(enriched_templates(spark, tables_dir), target_rows)


def write_synthetic_dataset(spark: SparkSession, tables_dir: str, interim_root: str,
                            target_rows: int = DEFAULT_TARGET_ROWS) -> dict:
    """Recompute the enrichment from the latest raw snapshots, scale it to
    ``target_rows`` and append the result as a new ``synthetic`` dataset, with a
    manifest row holding the base and target counts."""
    import datetime as _dt

    from ordersmith.sources.exports import append_order_dataset, as_order_documents

    templates = enriched_templates(spark, tables_dir)
    base = templates.count()
    docs = build_synthetic_orders(templates, target_rows)
    generated = _dt.datetime.now(_dt.timezone.utc)
    stored = as_order_documents(docs, "synthetic", generated, "synthetic_sequence")
    return append_order_dataset(stored, interim_root, {
        "dataset": "synthetic",
        "generated_at": generated,
        "base_record_count": base,
        "target_record_count": target_rows,
        "generation_strategy": "block replication with jittered quantities and discounts",
    })


# Every cart row's place in (snapshot_ts, record_pos) order, stated in SQL for checking.
DENSE_ORDER_SEQUENCE_SQL = """
SELECT snapshot_ts, record_pos, id, row_number() OVER (ORDER BY snapshot_ts, record_pos) - 1 AS seq FROM carts
"""


def _scaleout_sql() -> tuple[str, str]:
    from ordersmith.plans.enrichment import ENRICHED_CART_LINES_SQL, ORDER_HEADERS_SQL, _hash_sql

    plan = "WITH headers AS (" + ORDER_HEADERS_SQL + """),
r AS (SELECT CAST(ceil(10000.0 / count(*)) AS BIGINT) AS rr FROM headers),
gen AS (SELECT range AS i FROM range(10000))
SELECT g.i AS synthetic_sequence, h.order_id AS template_order_id, g.i % r.rr AS replica_index,
       1000001 + g.i AS order_id, h.customer_id
FROM gen g CROSS JOIN r JOIN headers h ON h.order_sequence = g.i // r.rr
"""
    args = "CAST(p.order_id AS VARCHAR), CAST(l.product_id AS VARCHAR), CAST(p.replica_index AS VARCHAR)"
    lines = "WITH plan AS (" + plan + "), lines AS (" + ENRICHED_CART_LINES_SQL + """),
jittered AS (
  SELECT p.order_id, l.line_sequence, l.product_id, l.price,
         greatest(1, l.quantity + """ + _hash_sql("'synthetic_qty'", args) + """ % 3 - 1) AS quantity,
         round_even(least(35.0, greatest(0.0, l.discount + (""" + _hash_sql("'synthetic_discount'", args) + """ % 5 - 2) * 0.25)) * 100, 0) / 100
           AS discount
  FROM plan p JOIN lines l ON l.order_id = p.template_order_id
),
grossed AS (SELECT *, round_even(price * quantity * 100, 0) / 100 AS gross_line_amount FROM jittered),
discounted AS (SELECT *, round_even(gross_line_amount * (discount / 100) * 100, 0) / 100 AS discount_amount FROM grossed)
SELECT order_id, line_sequence, product_id, price, quantity, discount, gross_line_amount, discount_amount,
       round_even((gross_line_amount - discount_amount) * 100, 0) / 100 AS net_line_amount
FROM discounted
"""
    return plan, lines


# The default (N = 10,000) replica plan and synthetic lines, stated in SQL for checking.
REPLICA_PLAN_SQL, SYNTHETIC_LINES_SQL = _scaleout_sql()
