"""A versioned store for the two warehouse analytics tables.

Every load writes both tables as new version folders and then publishes them
with one small manifest file, ``_published/v<number>.json``, that names both
folders. Readers take the newest manifest file, so both tables change together
or not at all: a job that stops before it leaves the published tables as they
were, and a rerun simply writes another version. Nothing is ever written over a
folder that a plan reads.

A manifest file can be made only once. Of two loads that start from the same
version, one publishes the next number and the other fails with
``PublishConflict``; run again, it starts from what the first one left.

Before the first publish, the store serves the seed tables it was opened with,
or two empty tables.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import file_names, write_new_file

CUSTOMER_TABLE = "customer_analytics"
ORDER_TABLE = "order_analytics"

# Column types of both tables.
ORDER_TYPES = {
    "order_id": "bigint", "customer_id": "bigint", "order_date": "date", "order_hour": "smallint",
    "total_items": "int", "gross_amount": "decimal(18,2)", "total_discount_amount": "decimal(18,2)",
    "net_amount": "decimal(18,2)", "final_amount": "decimal(18,2)", "discount_ratio": "decimal(8,4)",
    "order_complexity_score": "int", "dominant_category": "string",
}
CUSTOMER_TYPES = {
    "customer_id": "bigint", "full_name": "string", "email": "string", "email_domain": "string",
    "city": "string", "customer_tenure_days": "int", "total_orders": "int", "total_spent": "decimal(18,2)",
    "avg_order_value": "decimal(18,2)", "lifetime_value_score": "decimal(7,2)", "customer_segment": "string",
}


class PublishConflict(RuntimeError):
    """Another load has published since this one read the tables."""


@dataclass
class PublishedVersion:
    version: int
    customers_path: str
    orders_path: str
    customer_rows: int


class Warehouse:
    """Both analytics tables under one root folder, published together."""

    def __init__(self, spark: SparkSession, root: str, seed_customers: DataFrame | None = None,
                 seed_orders: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_customers = seed_customers
        self.seed_orders = seed_orders

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_published"

    def _latest(self, version: int | None = None) -> PublishedVersion | None:
        """The newest manifest, or that of the given version."""
        names = [n for n in file_names(self.spark, self.manifest_path) if n.startswith("v")]
        if version is not None:
            names = [n for n in names if n == _manifest_name(version)]
        if not names:
            return None
        row = json.loads(self.spark.read.text(f"{self.manifest_path}/{names[-1]}", wholetext=True).first()[0])
        return PublishedVersion(row["version"], row["customers_path"], row["orders_path"], row["customer_rows"])

    def version(self) -> int:
        """The number of the published version; 0 before the first."""
        latest = self._latest()
        return latest.version if latest else 0

    def tables(self, version: int | None = None) -> tuple[DataFrame, DataFrame]:
        """(customers, orders) as currently published, or as of an earlier version (0: before the first)."""
        latest = self._latest(version)
        if latest is None:
            if version:
                raise RuntimeError(f"version {version} is not published under {self.root}")
            seeds = (self.seed_customers, CUSTOMER_TYPES), (self.seed_orders, ORDER_TYPES)
            return tuple(_empty(self.spark, types) if seed is None else seed for seed, types in seeds)
        return self.spark.read.parquet(latest.customers_path), self.spark.read.parquet(latest.orders_path)

    def publish(self, customers: DataFrame | None, orders: DataFrame, kind: str, based_on: int | None = None) -> dict:
        """Write both tables as a new version, then make it current with one manifest file.

        ``based_on`` is the version that the tables were computed from, by default the
        current one; ``PublishConflict`` if it is no longer current at the end.
        Without ``customers``, the published customer table stays as it is and isn't copied."""
        latest = self._latest(based_on)
        version = 1 if latest is None else latest.version + 1
        tag = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        paths = {CUSTOMER_TABLE: f"{self.root}/{CUSTOMER_TABLE}/{tag}", ORDER_TABLE: f"{self.root}/{ORDER_TABLE}/{tag}"}
        written, counts = {CUSTOMER_TABLE: customers, ORDER_TABLE: orders}, {}
        if customers is None and latest:
            del written[CUSTOMER_TABLE]
            paths[CUSTOMER_TABLE], counts[CUSTOMER_TABLE] = latest.customers_path, latest.customer_rows
        elif customers is None:
            written[CUSTOMER_TABLE] = self.tables(0)[0]
        for name, df in written.items():
            obs = Observation(name)
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(paths[name])
            counts[name] = obs.get["rows"]
        now = _dt.datetime.now(_dt.timezone.utc)
        entry = {
            "version": version, "published_at": now.isoformat(), "kind": kind,
            "customers_path": paths[CUSTOMER_TABLE], "orders_path": paths[ORDER_TABLE],
            "customer_rows": counts[CUSTOMER_TABLE], "order_rows": counts[ORDER_TABLE],
        }
        if not write_new_file(self.spark, f"{self.manifest_path}/{_manifest_name(version)}", json.dumps(entry)):
            raise PublishConflict(f"version {version} of {self.root} was published by another load")
        return {"version": version, **counts}


def _manifest_name(version: int) -> str:
    return f"v{version:012d}.json"


def _empty(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in types.items()))


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write a computed table once to a new folder and read it back, so later
    checks, counts and writes reuse it instead of recomputing its lineage."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
