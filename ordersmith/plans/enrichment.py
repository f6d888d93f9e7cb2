"""Enrichment: raw cart, user and catalogue snapshots to nested order documents.

One lazy plan. Carts are exploded into priced lines, the catalogue is joined by
product id, lines are totalled per order, and headers, customers, signup dates
and payments are attached by key. Dimension joins are left to adaptive
execution, which broadcasts a side only when its measured size is under the
broadcast threshold and otherwise sort-merges; skew on a hot owner is split by
its skew-join handling. Per-order sequences come from range-partitioned prefix
sums (``operators.sequence``), so no window holds a whole cart or owner.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import (
    cents,
    collapse_whitespace,
    from_cents,
    lower_email,
    order_timestamp,
    payment_details,
    r2,
    shipping_cost,
    signup_gap_days,
)
from ordersmith.operators.checks import enforce_all
from ordersmith.operators.sequence import dense_sequence, sequence_within_groups
from ordersmith.plans.crawl import read_raw_snapshot
from ordersmith.plans.quality import enrichment_gates
from ordersmith.sources.exports import append_order_dataset, as_order_documents
from ordersmith.sources.tables import read_latest

def order_headers(carts: DataFrame) -> DataFrame:
    """One header per distinct (cart id, owner) with a dense input-order sequence
    (by the pair's first record_pos) and a deterministic order time."""
    pairs = carts.groupBy(F.col("id").alias("order_id"), F.col("userId").alias("customer_id")).agg(
        F.min("record_pos").alias("first_pos")
    )
    numbered = dense_sequence(pairs, ["first_pos"], "order_sequence")
    return numbered.select(
        "order_id",
        "customer_id",
        "order_sequence",
        order_timestamp(F.col("order_id"), F.col("customer_id")).alias("order_timestamp"),
    )


def profile_columns() -> list[F.Column]:
    """Cleaned name, lower-case e-mail and optional city of a user row."""
    return [
        F.col("id").alias("customer_id"),
        collapse_whitespace(F.col("firstName"), F.col("lastName")).alias("name"),
        lower_email(F.col("email")).alias("email"),
        F.col("address.city").alias("city"),
    ]


def customer_dimension(users: DataFrame) -> DataFrame:
    """The customer profile of every user row."""
    return users.select("record_pos", *profile_columns())


def product_dimension(products: DataFrame) -> DataFrame:
    """Catalogue projection; a missing discount is 0."""
    return products.select(
        "record_pos",
        F.col("id").alias("product_id"),
        "title",
        "category",
        "price",
        F.coalesce(F.col("discountPercentage"), F.lit(0.0)).alias("discount"),
    )


def priced_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Every cart line priced: cart values first, catalogue values as fallback,
    quoted cart totals trusted over recomputed ones. Lines keep their cart row's
    ``record_pos`` and array index ``idx``, which order them within the order."""
    lines = carts.select(
        F.col("id").alias("order_id"),
        F.col("userId").alias("customer_id"),
        "record_pos",
        F.posexplode("products").alias("idx", "p"),
    )
    catalogue = product_dimension(products).select(
        "product_id",
        F.col("title").alias("cat_title"),
        "category",
        F.col("price").alias("cat_price"),
        F.col("discount").alias("cat_discount"),
    )
    joined = lines.join(catalogue, F.col("p.id") == F.col("product_id"), "left").drop("product_id")
    price = r2(F.coalesce(F.col("p.price"), F.col("cat_price")))
    discount = r2(F.coalesce(F.col("p.discountPercentage"), F.col("cat_discount")))
    gross = r2(F.coalesce(F.col("p.total"), price * F.col("p.quantity")))
    net = r2(F.coalesce(F.col("p.discountedTotal"), r2(gross * (F.lit(1.0) - discount / F.lit(100.0)))))
    return joined.select(
        "order_id",
        "customer_id",
        "record_pos",
        "idx",
        F.col("p.id").alias("product_id"),
        F.coalesce(F.col("p.title"), F.col("cat_title")).alias("title"),
        "category",
        price.alias("price"),
        F.col("p.quantity").alias("quantity"),
        discount.alias("discount"),
        gross.alias("gross_line_amount"),
        net.alias("net_line_amount"),
        r2(gross - net).alias("discount_amount"),
    )


def enriched_cart_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Priced lines with ``line_sequence``: the 0-based place of the line within its
    order by (record_pos, array index), so a repeated cart adds its lines again.

    The sequence restarts per order; it comes from range-partitioned prefix sums
    over cart rows weighted by their line counts, so a cart repeated many times
    is spread over several tasks instead of one window partition."""
    rows = carts.select(
        F.col("id").alias("order_id"), "record_pos", F.greatest(F.size("products"), F.lit(0)).alias("n_lines")
    )
    offsets = sequence_within_groups(rows, ["order_id"], ["record_pos"], F.col("n_lines"), "line_offset")
    lines = priced_lines(carts, products)
    return lines.join(offsets.select("order_id", "record_pos", "line_offset"), ["order_id", "record_pos"]).select(
        "order_id",
        "customer_id",
        (F.col("line_offset") + F.col("idx")).cast("int").alias("line_sequence"),
        "product_id",
        "title",
        "category",
        "price",
        "quantity",
        "discount",
        "gross_line_amount",
        "net_line_amount",
        "discount_amount",
    )


def cart_order_totals(lines: DataFrame) -> DataFrame:
    """Per order: items, gross, discount and net, and the quoted shipping cost."""
    agg = lines.groupBy("order_id", "customer_id").agg(
        F.sum("quantity").alias("total_items"),
        F.coalesce(F.sum(cents(F.col("gross_line_amount"))), F.lit(0)).alias("gross_c"),
        F.coalesce(F.sum(cents(F.col("discount_amount"))), F.lit(0)).alias("disc_c"),
    )
    gross = from_cents(F.col("gross_c"))
    return agg.select(
        "order_id",
        "customer_id",
        "total_items",
        gross.alias("gross_amount"),
        from_cents(F.col("disc_c")).alias("total_discount_amount"),
        from_cents(F.col("gross_c") - F.col("disc_c")).alias("net_amount"),
        shipping_cost(F.col("total_items"), gross).alias("shipping_cost"),
    )


def customer_signup_dates(headers: DataFrame) -> DataFrame:
    """Signup = UTC date of the customer's first order minus a deterministic gap."""
    first = headers.groupBy("customer_id").agg(F.min("order_timestamp").alias("first_order_timestamp"))
    gap = signup_gap_days(F.col("customer_id"))
    return first.select(
        "customer_id",
        "first_order_timestamp",
        gap.alias("signup_gap_days"),
        F.date_sub(F.to_date("first_order_timestamp"), gap).alias("signup_date"),
    )


def order_payments(headers: DataFrame) -> DataFrame:
    """Deterministic payment method, status and transaction id per order."""
    return headers.select(
        "order_id", "customer_id", payment_details(F.col("order_id"), F.col("customer_id")).alias("pd")
    ).select("order_id", "customer_id", "pd.*")


def _line_item(lines: DataFrame) -> F.Column:
    return F.struct(F.col("product_id").alias("id"), "title", "category", "price", "quantity", "discount")


def _sorted_items(lines: DataFrame) -> F.Column:
    """Line items sorted by their place in the order: ``line_sequence`` when the
    lines carry it, else (record_pos, array index), which gives the same order."""
    if "line_sequence" in lines.columns:
        key = F.struct(F.col("line_sequence").alias("a"), F.lit(0).cast("long").alias("b"))
    else:
        key = F.struct(F.col("record_pos").alias("a"), F.col("idx").cast("long").alias("b"))
    keyed = F.struct(key.alias("k"), _line_item(lines).alias("v"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["v"])


def order_documents_body(lines: DataFrame) -> DataFrame:
    """Totals, shipping and the nested product list of every order, from one
    aggregation over its lines (one shuffle of the lines, not one per result)."""
    agg = lines.groupBy("order_id", "customer_id").agg(
        F.sum("quantity").alias("total_items"),
        F.coalesce(F.sum(cents(F.col("gross_line_amount"))), F.lit(0)).alias("gross_c"),
        F.coalesce(F.sum(cents(F.col("discount_amount"))), F.lit(0)).alias("disc_c"),
        _sorted_items(lines).alias("products"),
    )
    gross = from_cents(F.col("gross_c"))
    return agg.select(
        "order_id",
        "customer_id",
        "products",
        "total_items",
        gross.alias("gross_amount"),
        from_cents(F.col("disc_c")).alias("total_discount_amount"),
        from_cents(F.col("gross_c") - F.col("disc_c")).alias("net_amount"),
        shipping_cost(F.col("total_items"), gross).alias("shipping_cost"),
    )


def build_enriched_orders(carts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Nested order documents from one snapshot of each raw table (gates not run).

    Customer attributes are joined to the narrow headers first, so the wide
    per-order bodies (with their product arrays) are shuffled once, by their
    own aggregation, and joined on the key they are already partitioned by."""
    headers = order_headers(carts)
    body = order_documents_body(priced_lines(carts, products))
    signups = customer_signup_dates(headers).select("customer_id", "signup_date")
    customers = customer_dimension(users).drop("record_pos").join(signups, "customer_id", "full_outer")
    described = headers.join(customers, "customer_id", "left")
    docs = described.join(body, ["order_id", "customer_id"])
    return docs.select(
        "order_sequence",
        "order_id",
        "order_timestamp",
        F.struct(
            F.col("customer_id").alias("id"), "name", "email", "city", "signup_date"
        ).alias("customer"),
        "products",
        payment_details(F.col("order_id"), F.col("customer_id")).alias("payment_details"),
        "shipping_cost",
        "total_items",
        "gross_amount",
        "total_discount_amount",
        "net_amount",
    )


def latest_raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(carts, users, products) of the newest snapshot of each raw table."""
    return tuple(read_latest(spark, tables_dir, t) for t in ("carts", "users", "products"))


def gated_enriched_orders(carts: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Run the enrichment gates (one action), then return the document plan."""
    enforce_all(enrichment_gates(carts, users, products))
    return build_enriched_orders(carts, users, products)


# Entry points over a folder of tables.


def order_headers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ordersmith.operators.checks import enforce
    from ordersmith.plans.quality import cart_cast_violations

    carts = read_latest(spark, tables_dir, "carts")
    enforce(cart_cast_violations(carts).filter(F.col("field") == "userId"), "cast_violations")
    return order_headers(carts)


def customer_dimension_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_dimension(read_latest(spark, tables_dir, "users"))


def product_dimension_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_dimension(read_latest(spark, tables_dir, "products"))


def enriched_cart_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_cart_lines(read_latest(spark, tables_dir, "carts"), read_latest(spark, tables_dir, "products"))


def cart_order_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_order_totals(enriched_cart_lines_query(spark, tables_dir))


def customer_signup_dates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_signup_dates(order_headers_query(spark, tables_dir))


def order_payments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_payments(order_headers_query(spark, tables_dir))


def enriched_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gated_enriched_orders(*latest_raw(spark, tables_dir))


def export_orders_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ordersmith.sources.exports import orders_as_json

    return orders_as_json(enriched_orders_query(spark, tables_dir))


def append_enriched_dataset(docs: DataFrame, snapshots: dict[str, DataFrame], interim_root: str) -> dict:
    """Append enriched documents as a new ``enriched`` dataset, with a manifest row
    naming the snapshots they were built from; returns that row."""
    generated = _dt.datetime.now(_dt.timezone.utc)
    sources = {name: df.select(F.max("snapshot_ts")).first()[0].isoformat() for name, df in snapshots.items()}
    return append_order_dataset(as_order_documents(docs, "enriched", generated, "order_sequence"), interim_root, {
        "dataset": "enriched",
        "generated_at": generated,
        "source_snapshots": ",".join(f"{k}={v}" for k, v in sorted(sources.items())),
    })


def write_enriched_dataset(spark: SparkSession, tables_dir: str, interim_root: str, raw_root: str | None = None) -> dict:
    """Run the enrichment on the latest raw snapshots and store its documents. The
    snapshots are the raw tables, or those that an ingest wrote under ``raw_root``."""
    if raw_root is None:
        carts, users, products = latest_raw(spark, tables_dir)
    else:
        carts, users, products = (read_raw_snapshot(spark, raw_root, t) for t in ("carts", "users", "products"))
    docs = gated_enriched_orders(carts, users, products)
    return append_enriched_dataset(docs, {"carts": carts, "users": users, "products": products}, interim_root)


# The same results stated in SQL over the tables, for checking. H(...) is the
# first 8 hex digits of md5 of the parts joined by '|', read as an integer.
def _hash_sql(*parts: str) -> str:
    return "CAST(('0x' || substr(md5(concat_ws('|', " + ", ".join(parts) + ")), 1, 8)) AS BIGINT)"


_LATEST_SQL = """
carts_latest AS (SELECT * FROM carts WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM carts)),
products_latest AS (SELECT * FROM products WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM products)),
users_latest AS (SELECT * FROM users WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM users))"""

PRODUCT_DIMENSION_SQL = "WITH " + _LATEST_SQL + """
SELECT record_pos, id AS product_id, title, category, price, coalesce("discountPercentage", 0.0) AS discount
FROM products_latest
"""

CUSTOMER_DIMENSION_SQL = "WITH " + _LATEST_SQL + r"""
SELECT record_pos, id AS customer_id,
       trim(regexp_replace(coalesce("firstName", '') || ' ' || coalesce("lastName", ''),
                           '[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g')) AS name,
       lower(coalesce(email, '')) AS email,
       address.city AS city
FROM users_latest
"""

ENRICHED_CART_LINES_SQL = "WITH " + _LATEST_SQL + """,
exploded AS (
  SELECT id AS order_id, "userId" AS customer_id, record_pos,
         unnest(generate_series(0, len(products) - 1)) AS idx, unnest(products) AS p
  FROM carts_latest
),
catalogue AS (
  SELECT id AS product_id, title AS cat_title, category, price AS cat_price,
         coalesce("discountPercentage", 0.0) AS cat_discount
  FROM products_latest
),
priced AS (
  SELECT e.order_id, e.customer_id, e.record_pos, e.idx, e.p.id AS product_id,
         coalesce(e.p.title, c.cat_title) AS title, c.category,
         round_even(coalesce(e.p.price, c.cat_price) * 100, 0) / 100 AS price, e.p.quantity AS quantity,
         round_even(coalesce(e.p."discountPercentage", c.cat_discount) * 100, 0) / 100 AS discount,
         e.p.total AS quoted_total, e.p."discountedTotal" AS quoted_net
  FROM exploded e LEFT JOIN catalogue c ON e.p.id = c.product_id
),
grossed AS (
  SELECT *, round_even(coalesce(quoted_total, price * quantity) * 100, 0) / 100 AS gross_line_amount FROM priced
),
netted AS (
  SELECT *, round_even(coalesce(quoted_net, round_even(gross_line_amount * (1 - discount / 100) * 100, 0) / 100) * 100, 0)
            / 100 AS net_line_amount
  FROM grossed
)
SELECT order_id, customer_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY record_pos, idx) - 1 AS INTEGER) AS line_sequence,
       product_id, title, category, price, quantity, discount, gross_line_amount, net_line_amount,
       round_even((gross_line_amount - net_line_amount) * 100, 0) / 100 AS discount_amount
FROM netted
"""

CART_ORDER_TOTALS_SQL = "WITH lines AS (" + ENRICHED_CART_LINES_SQL + """),
t AS (
  SELECT order_id, customer_id, sum(quantity) AS total_items,
         coalesce(sum(CAST(round_even(gross_line_amount * 100, 0) AS BIGINT)), 0) AS gc,
         coalesce(sum(CAST(round_even(discount_amount * 100, 0) AS BIGINT)), 0) AS dc
  FROM lines GROUP BY order_id, customer_id
)
SELECT order_id, customer_id, total_items, CAST(gc AS DOUBLE) / 100 AS gross_amount,
       CAST(dc AS DOUBLE) / 100 AS total_discount_amount, CAST(gc - dc AS DOUBLE) / 100 AS net_amount,
       CASE WHEN CAST(gc AS DOUBLE) / 100 >= 300 THEN 0.0
            ELSE round_even((4.99 + 0.5 * total_items) * 100, 0) / 100 END AS shipping_cost
FROM t
"""

ORDER_HEADERS_SQL = "WITH " + _LATEST_SQL + """,
pairs AS (SELECT id AS order_id, "userId" AS customer_id, min(record_pos) AS first_pos FROM carts_latest GROUP BY 1, 2),
hashed AS (SELECT *, """ + _hash_sql("'order_ts'", "CAST(order_id AS VARCHAR)", "CAST(customer_id AS VARCHAR)") + """ AS s FROM pairs)
SELECT order_id, customer_id, row_number() OVER (ORDER BY first_pos) - 1 AS order_sequence,
       to_timestamp(1735689600 + (s % 365) * 86400 + ((s // 365) % 24) * 3600 + ((s // 1000) % 60) * 60) AS order_timestamp
FROM hashed
"""

ORDER_PAYMENTS_SQL = "WITH headers AS (" + ORDER_HEADERS_SQL + """)
SELECT order_id, customer_id,
       ['card', 'paypal', 'bank_transfer', 'cash_on_delivery'][
         (""" + _hash_sql("'payment'", "CAST(order_id AS VARCHAR)", "CAST(customer_id AS VARCHAR)") + """ % 4) + 1
       ] AS payment_method,
       'paid' AS payment_status,
       'TXN-' || lpad(CAST(""" + _hash_sql("'txn'", "CAST(order_id AS VARCHAR)") + """ % 100000000 AS VARCHAR), 8, '0') AS transaction_id
FROM headers
"""

CUSTOMER_SIGNUP_DATES_SQL = "WITH headers AS (" + ORDER_HEADERS_SQL + """),
firsts AS (SELECT customer_id, min(order_timestamp) AS first_order_timestamp FROM headers GROUP BY customer_id),
gaps AS (SELECT *, CAST(30 + """ + _hash_sql("'signup'", "CAST(customer_id AS VARCHAR)") + """ % 720 AS INTEGER) AS signup_gap_days FROM firsts)
SELECT customer_id, first_order_timestamp, signup_gap_days,
       CAST(CAST(first_order_timestamp AS DATE) - signup_gap_days AS DATE) AS signup_date
FROM gaps
"""
