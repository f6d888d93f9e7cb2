"""Data-quality gates over the raw and interim tables.

Each function returns the violating rows; the jobs run them through
``operators.checks.enforce`` before writing. All checks are narrow projections
or partially aggregated group-bys, so a hot key (one user owning a large share
of carts, one repeated document) is combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import iso_date, iso_instant
from ordersmith.sources.tables import latest_snapshot, read_table


VIOLATION_COLUMNS = ("table_name", "dataset", "snapshot_ts", "record_pos", "id")


def _null_text() -> Column:
    return F.lit(None).cast("string")


def _failures(checks: list[tuple[str, Column, Column]]) -> Column:
    """Array of (field, value) structs for the checks that fail on a row."""
    hits = [
        F.when(failed, F.struct(F.lit(field).alias("field"), value.cast("string").alias("value")))
        for field, failed, value in checks
    ]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def _any_line(field: str) -> Column:
    """True when a non-null line element has a null ``field``."""
    return F.coalesce(
        F.exists("products", lambda p: p.isNotNull() & p[field].isNull()), F.lit(False)
    )


def _carts_identity(carts: DataFrame) -> list[Column]:
    return [
        F.lit("carts").alias("table_name"),
        F.lit("").alias("dataset"),
        F.col("snapshot_ts"),
        F.col("record_pos"),
        F.col("id"),
    ]


def _docs_identity(docs: DataFrame) -> list[Column]:
    return [
        F.lit("order_docs").alias("table_name"),
        F.col("dataset"),
        F.col("generated_at").alias("snapshot_ts"),
        F.col("record_pos"),
        F.col("order_id").alias("id"),
    ]


def cart_cast_violations(carts: DataFrame) -> DataFrame:
    """Cart rows whose owner, line product id or line quantity is null."""
    checks = [
        ("userId", F.col("userId").isNull(), _null_text()),
        ("products.id", _any_line("id"), _null_text()),
        ("products.quantity", _any_line("quantity"), _null_text()),
    ]
    return (
        carts.select(*_carts_identity(carts), _failures(checks).alias("f"))
        .filter(F.size("f") > 0)
        .select(*VIOLATION_COLUMNS, F.explode("f").alias("x"))
        .select(*VIOLATION_COLUMNS, "x.field", "x.value")
    )


def doc_cast_violations(docs: DataFrame) -> DataFrame:
    """Order documents with a null id or quantity, or a time or date that does not parse."""
    ts = F.col("order_timestamp")
    signup = F.col("customer.signup_date")
    checks = [
        ("order_id", F.col("order_id").isNull(), _null_text()),
        ("customer.id", F.col("customer.id").isNull(), _null_text()),
        ("products.id", _any_line("id"), _null_text()),
        ("products.quantity", _any_line("quantity"), _null_text()),
        ("order_timestamp", ts.isNull() | iso_instant(ts).isNull(), ts),
        ("customer.signup_date", signup.isNull() | iso_date(signup).isNull(), signup),
    ]
    return (
        docs.select(*_docs_identity(docs), _failures(checks).alias("f"))
        .filter(F.size("f") > 0)
        .select(*VIOLATION_COLUMNS, F.explode("f").alias("x"))
        .select(*VIOLATION_COLUMNS, "x.field", "x.value")
    )


def cast_violations(carts: DataFrame, docs: DataFrame) -> DataFrame:
    """Required values that are null or do not parse, in carts and order documents."""
    return cart_cast_violations(carts).unionByName(doc_cast_violations(docs))


def _basket_reason() -> Column:
    p = F.col("products")
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(F.size(p) == 0, F.lit("empty"))
        .when(F.exists(p, lambda x: x.isNull()), F.lit("null_element"))
    )


def cart_empty_baskets(carts: DataFrame) -> DataFrame:
    return (
        carts.select(*_carts_identity(carts), _basket_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def doc_empty_baskets(docs: DataFrame) -> DataFrame:
    return (
        docs.select(*_docs_identity(docs), _basket_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def empty_baskets(carts: DataFrame, docs: DataFrame) -> DataFrame:
    """Carts and documents whose product list is null, empty or holds a null."""
    return cart_empty_baskets(carts).unionByName(doc_empty_baskets(docs))


def _duplicates(df: DataFrame, table: str, id_col: str, dataset: Column, snapshot: Column) -> DataFrame:
    return (
        df.groupBy(dataset.alias("dataset"), snapshot.alias("snapshot_ts"), F.col(id_col).alias("id"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), "dataset", "snapshot_ts", "id", "occurrences")
    )


def duplicate_record_ids(products: DataFrame, users: DataFrame, carts: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids that occur more than once within one snapshot or one order dataset."""
    parts = [
        _duplicates(products, "products", "id", F.lit(""), F.col("snapshot_ts")),
        _duplicates(users, "users", "id", F.lit(""), F.col("snapshot_ts")),
        _duplicates(carts, "carts", "id", F.lit(""), F.col("snapshot_ts")),
        _duplicates(docs, "order_docs", "order_id", F.col("dataset"), F.col("generated_at")),
    ]
    return reduce(DataFrame.unionByName, parts)


def _repeated_ids(df: DataFrame, table: str) -> DataFrame:
    return (
        df.groupBy("snapshot_ts", "id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), "snapshot_ts", "id", "rows", F.lit(None).cast("long").alias("owners"))
    )


def cart_owner_conflicts(carts: DataFrame) -> DataFrame:
    """Cart ids claimed by more than one distinct non-null owner in a snapshot."""
    return (
        carts.groupBy("snapshot_ts", "id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("userId").alias("owners"))
        .filter(F.col("owners") > 1)
        .select(F.lit("carts").alias("table_name"), "snapshot_ts", "id", "rows", "owners")
    )


def join_key_conflicts(users: DataFrame, products: DataFrame, carts: DataFrame) -> DataFrame:
    """Keys that break the enrichment joins: repeated user or product ids, shared carts."""
    return reduce(
        DataFrame.unionByName,
        [_repeated_ids(users, "users"), _repeated_ids(products, "products"), cart_owner_conflicts(carts)],
    )


def orphan_customers(carts: DataFrame, latest_users: DataFrame) -> DataFrame:
    """Per carts snapshot, owners that the user snapshot lacks."""
    owners = carts.filter(F.col("userId").isNotNull()).select(
        F.col("snapshot_ts").alias("carts_snapshot_ts"), F.col("userId").alias("customer_id")
    ).distinct()
    known = latest_users.select(F.col("id").alias("customer_id")).distinct()
    return owners.join(known, "customer_id", "left_anti").select("carts_snapshot_ts", "customer_id")


def orphan_products(carts: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Per carts snapshot, line product ids the catalogue lacks or holds without a category."""
    used = (
        carts.select(F.col("snapshot_ts").alias("carts_snapshot_ts"), F.explode("products").alias("p"))
        .filter(F.col("p").isNotNull() & F.col("p.id").isNotNull())
        .select("carts_snapshot_ts", F.col("p.id").alias("product_id"))
        .distinct()
    )
    catalogue = latest_products.groupBy(F.col("id").alias("product_id")).agg(
        F.max(F.col("category").isNotNull()).alias("has_category")
    )
    return (
        used.join(catalogue, "product_id", "left")
        .filter(F.col("has_category").isNull() | ~F.col("has_category"))
        .select(
            "carts_snapshot_ts",
            "product_id",
            F.when(F.col("has_category").isNull(), F.lit("missing")).otherwise(F.lit("null_category")).alias("reason"),
        )
    )


def enrichment_gates(carts: DataFrame, users: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The gates the enrichment runs on the latest snapshots before writing."""
    return {
        "empty_baskets": cart_empty_baskets(carts),
        "cast_violations": cart_cast_violations(carts),
        "join_key_conflicts": join_key_conflicts(users, products, carts),
        "orphan_customers": orphan_customers(carts, users),
        "orphan_products": orphan_products(carts, products),
    }


def analytics_gates(docs: DataFrame) -> dict[str, DataFrame]:
    """The gates the analytics jobs run on the chosen order dataset."""
    return {"cast_violations": doc_cast_violations(docs), "empty_baskets": doc_empty_baskets(docs)}


# Entry points over a folder of tables.


def empty_baskets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_baskets(read_table(spark, tables_dir, "carts"), read_table(spark, tables_dir, "order_docs"))


def cast_violations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_violations(read_table(spark, tables_dir, "carts"), read_table(spark, tables_dir, "order_docs"))


def duplicate_record_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_record_ids(*(read_table(spark, tables_dir, t) for t in ("products", "users", "carts", "order_docs")))


def join_key_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_key_conflicts(*(read_table(spark, tables_dir, t) for t in ("users", "products", "carts")))


def orphan_customers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = latest_snapshot(read_table(spark, tables_dir, "users"))
    return orphan_customers(read_table(spark, tables_dir, "carts"), users)


def orphan_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = latest_snapshot(read_table(spark, tables_dir, "products"))
    return orphan_products(read_table(spark, tables_dir, "carts"), products)


# The gates stated in SQL over the tables, for checking.
_REASON_SQL = """CASE WHEN products IS NULL THEN 'null' WHEN len(products) = 0 THEN 'empty' ELSE 'null_element' END"""
_BAD_BASKET_SQL = "products IS NULL OR len(products) = 0 OR len(list_filter(products, lambda x: x IS NULL)) > 0"

EMPTY_BASKETS_SQL = f"""
SELECT 'carts' AS table_name, '' AS dataset, snapshot_ts, record_pos, id, {_REASON_SQL} AS reason
FROM carts WHERE {_BAD_BASKET_SQL}
UNION ALL
SELECT 'order_docs', dataset, generated_at, record_pos, order_id, {_REASON_SQL}
FROM order_docs WHERE {_BAD_BASKET_SQL}
"""

_LINE_NULL_SQL = "coalesce(len(list_filter(products, lambda p: p IS NOT NULL AND p.{f} IS NULL)) > 0, false)"
_ISO_INSTANT_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$'"
_ISO_DATE_SQL = r"'^\d{4}-\d{2}-\d{2}$'"

CAST_VIOLATIONS_SQL = f"""
WITH c AS (SELECT 'carts' AS table_name, '' AS dataset, snapshot_ts, record_pos, id, "userId", products FROM carts),
d AS (
  SELECT 'order_docs' AS table_name, dataset, generated_at AS snapshot_ts, record_pos, order_id AS id,
         customer.id AS customer_id, products, order_timestamp AS ts, customer.signup_date AS signup
  FROM order_docs
)
SELECT table_name, dataset, snapshot_ts, record_pos, id, 'userId' AS field, CAST(NULL AS VARCHAR) AS value FROM c WHERE "userId" IS NULL
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'products.id', NULL FROM c WHERE {_LINE_NULL_SQL.format(f='id')}
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'products.quantity', NULL FROM c WHERE {_LINE_NULL_SQL.format(f='quantity')}
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'order_id', NULL FROM d WHERE id IS NULL
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'customer.id', NULL FROM d WHERE customer_id IS NULL
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'products.id', NULL FROM d WHERE {_LINE_NULL_SQL.format(f='id')}
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'products.quantity', NULL FROM d WHERE {_LINE_NULL_SQL.format(f='quantity')}
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'order_timestamp', ts FROM d
  WHERE ts IS NULL OR NOT regexp_full_match(ts, {_ISO_INSTANT_SQL}) OR TRY_CAST(ts AS TIMESTAMPTZ) IS NULL
UNION ALL SELECT table_name, dataset, snapshot_ts, record_pos, id, 'customer.signup_date', signup FROM d
  WHERE signup IS NULL OR NOT regexp_full_match(signup, {_ISO_DATE_SQL}) OR TRY_CAST(signup AS DATE) IS NULL
"""

DUPLICATE_RECORD_IDS_SQL = """
SELECT 'products' AS table_name, '' AS dataset, snapshot_ts, id, count(*) AS occurrences FROM products GROUP BY snapshot_ts, id HAVING count(*) > 1
UNION ALL SELECT 'users', '', snapshot_ts, id, count(*) FROM users GROUP BY snapshot_ts, id HAVING count(*) > 1
UNION ALL SELECT 'carts', '', snapshot_ts, id, count(*) FROM carts GROUP BY snapshot_ts, id HAVING count(*) > 1
UNION ALL SELECT 'order_docs', dataset, generated_at, order_id, count(*) FROM order_docs
  GROUP BY dataset, generated_at, order_id HAVING count(*) > 1
"""

JOIN_KEY_CONFLICTS_SQL = """
SELECT 'users' AS table_name, snapshot_ts, id, count(*) AS rows, CAST(NULL AS BIGINT) AS owners FROM users
  GROUP BY snapshot_ts, id HAVING count(*) > 1
UNION ALL SELECT 'products', snapshot_ts, id, count(*), NULL FROM products GROUP BY snapshot_ts, id HAVING count(*) > 1
UNION ALL SELECT 'carts', snapshot_ts, id, count(*), count(DISTINCT "userId") FROM carts
  GROUP BY snapshot_ts, id HAVING count(DISTINCT "userId") > 1
"""

ORPHAN_CUSTOMERS_SQL = """
SELECT DISTINCT c.snapshot_ts AS carts_snapshot_ts, c."userId" AS customer_id
FROM carts c
WHERE c."userId" IS NOT NULL
  AND c."userId" NOT IN (SELECT id FROM users WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM users))
"""

ORPHAN_PRODUCTS_SQL = """
WITH used AS (
  SELECT DISTINCT snapshot_ts AS carts_snapshot_ts, p.id AS product_id
  FROM (SELECT snapshot_ts, unnest(products) AS p FROM carts) WHERE p IS NOT NULL AND p.id IS NOT NULL
),
catalogue AS (
  SELECT id AS product_id, bool_or(category IS NOT NULL) AS has_category FROM products
  WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM products) GROUP BY id
)
SELECT u.carts_snapshot_ts, u.product_id, CASE WHEN c.product_id IS NULL THEN 'missing' ELSE 'null_category' END AS reason
FROM used u LEFT JOIN catalogue c USING (product_id)
WHERE c.product_id IS NULL OR NOT c.has_category
"""
