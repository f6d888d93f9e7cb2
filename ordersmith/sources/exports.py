"""JSON exports of order documents and snapshot writers.

Exports keep every key: a missing value is written as ``null`` rather than
omitted (Spark omits null fields unless ``ignoreNullFields`` is false). Times are
ISO text in UTC, dates ``YYYY-MM-DD``. Files are JSON Lines, one object per line,
so that readers can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
JSON_OPTIONS = {"ignoreNullFields": "false"}

DOCUMENT_KEYS = (
    "order_id", "order_timestamp", "customer", "products", "payment_details", "shipping_cost",
    "total_items", "gross_amount", "total_discount_amount", "net_amount",
)


def document_record(docs: DataFrame) -> F.Column:
    """The export object of an order document, keys in their published order."""
    customer = F.struct(
        F.col("customer.id").alias("id"),
        F.col("customer.name").alias("name"),
        F.col("customer.email").alias("email"),
        F.col("customer.city").alias("city"),
        F.date_format("customer.signup_date", "yyyy-MM-dd").alias("signup_date"),
    )
    fields = {
        "order_id": F.col("order_id"),
        "order_timestamp": F.date_format("order_timestamp", ISO_UTC),
        "customer": customer,
        "products": F.col("products"),
        "payment_details": F.col("payment_details"),
        "shipping_cost": F.col("shipping_cost"),
        "total_items": F.col("total_items"),
        "gross_amount": F.col("gross_amount"),
        "total_discount_amount": F.col("total_discount_amount"),
        "net_amount": F.col("net_amount"),
    }
    return F.struct(*[fields[k].alias(k) for k in DOCUMENT_KEYS])


def orders_as_json(docs: DataFrame) -> DataFrame:
    """(order_id, json) with one complete JSON object per document."""
    return docs.select("order_id", F.to_json(document_record(docs), JSON_OPTIONS).alias("json"))


def write_orders_jsonl(docs: DataFrame, path: str) -> None:
    """Write documents as JSON Lines under a new folder, in order_sequence order."""
    ordered = docs.orderBy("order_sequence") if "order_sequence" in docs.columns else docs
    ordered.select(document_record(ordered).alias("r")).select("r.*").write.options(**JSON_OPTIONS).mode(
        "errorifexists"
    ).json(path)


def as_order_documents(docs: DataFrame, dataset: str, generated_at, position: str) -> DataFrame:
    """Documents in the stored order-dataset layout: ISO text times and dates,
    the dataset name and generation time, and ``record_pos`` from ``position``."""
    return docs.select(
        "order_id",
        F.date_format("order_timestamp", ISO_UTC).alias("order_timestamp"),
        F.struct(
            F.col("customer.id").alias("id"),
            F.col("customer.name").alias("name"),
            F.col("customer.email").alias("email"),
            F.col("customer.city").alias("city"),
            F.date_format("customer.signup_date", "yyyy-MM-dd").alias("signup_date"),
        ).alias("customer"),
        "products",
        "payment_details",
        "shipping_cost",
        "total_items",
        "gross_amount",
        "total_discount_amount",
        "net_amount",
        F.lit(dataset).alias("dataset"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.col(position).cast("long").alias("record_pos"),
    )


def append_order_dataset(docs: DataFrame, interim_root: str, manifest: dict) -> dict:
    """Append one dataset to ``<interim_root>/order_docs.parquet`` in ``record_pos``
    order (earlier datasets stay), then a manifest row describing it; returns the
    manifest row."""
    from pyspark.sql import Observation

    root = interim_root.rstrip("/")
    obs = Observation("documents")
    ordered = docs.orderBy("record_pos")
    ordered.observe(obs, F.count(F.lit(1)).alias("documents")).write.mode("append").parquet(f"{root}/order_docs.parquet")
    row = {**manifest, "documents": obs.get["documents"]}
    spark = docs.sparkSession
    spark.createDataFrame([row]).coalesce(1).write.mode("append").parquet(f"{root}/_manifest/{manifest['dataset']}")
    return row
