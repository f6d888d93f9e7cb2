"""Reading the raw, interim and warehouse tables, and choosing snapshots.

Tables live as ``<name>.parquet`` under one folder. Raw tables (``products``,
``users``, ``carts``) hold several snapshots told apart by ``snapshot_ts``; the
interim ``order_docs`` table holds datasets told apart by ``(dataset,
generated_at)``. A job reads the latest snapshot or the preferred dataset by
filtering on those columns, which prunes partitions and row groups at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import prepare

RAW_TABLES = ("products", "users", "carts")
ORDER_SOURCES = ("auto", "synthetic", "enriched")


class NoDataError(RuntimeError):
    """Raised when a job has no snapshot or dataset to read."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read lazily with its stored schema."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def latest_snapshot_ts(raw: DataFrame) -> datetime:
    """Greatest ``snapshot_ts`` of a raw table; fails when it has none."""
    row = raw.agg(F.max("snapshot_ts").alias("ts")).first()
    if row is None or row["ts"] is None:
        raise NoDataError("the table holds no snapshot")
    return row["ts"]


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the newest snapshot, chosen by time rather than by any name."""
    return raw.filter(F.col("snapshot_ts") == F.lit(latest_snapshot_ts(raw)))


def read_latest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return latest_snapshot(read_table(spark, tables_dir, name))


@dataclass(frozen=True)
class DatasetPick:
    """The order dataset a source setting resolves to."""

    source: str
    dataset: str
    generated_at: datetime


def dataset_summary(order_docs: DataFrame) -> DataFrame:
    """One row per order dataset with its document and distinct order counts."""
    return order_docs.groupBy("dataset", "generated_at").agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("order_id").alias("distinct_orders"),
    )


def preferred_datasets(order_docs: DataFrame) -> DataFrame:
    """The dataset each source setting picks: ``synthetic`` and ``enriched`` take
    their newest dataset; ``auto`` takes the synthetic pick if there is one,
    however old, else the enriched pick. Settings with nothing to pick have no row."""
    summary = dataset_summary(order_docs)
    newest = summary.groupBy("dataset").agg(
        F.max_by(F.struct("generated_at", "documents", "distinct_orders"), "generated_at").alias("p")
    )
    kinds = newest.filter(F.col("dataset").isin("synthetic", "enriched")).select(
        F.col("dataset").alias("source"), "dataset", "p.*"
    )
    auto = (
        kinds.groupBy()
        .agg(
            F.max_by(
                F.struct("dataset", "generated_at", "documents", "distinct_orders"),
                F.when(F.col("dataset") == "synthetic", F.lit(1)).otherwise(F.lit(0)),
            ).alias("p")
        )
        .filter(F.col("p").isNotNull())
        .select(F.lit("auto").alias("source"), "p.*")
    )
    return kinds.unionByName(auto)


def pick_dataset(order_docs: DataFrame, source: str = "auto") -> DatasetPick:
    """Resolve a source setting to one dataset; unknown settings and empty picks fail.

    Only the ``dataset`` and ``generated_at`` columns are read, and reduced to the
    newest time per dataset kind, so the choice costs one small aggregate; no
    per-dataset counts are computed."""
    if source not in ORDER_SOURCES:
        raise ValueError(f"source must be one of {', '.join(ORDER_SOURCES)}, not {source!r}")
    kinds = ("synthetic",) if source == "synthetic" else ("enriched",) if source == "enriched" else ("synthetic", "enriched")
    found = (
        order_docs.select("dataset", "generated_at")
        .filter(F.col("dataset").isin(*kinds))
        .groupBy("dataset")
        .agg(F.max("generated_at").alias("generated_at"))
        .collect()
    )
    newest = {r["dataset"]: r["generated_at"] for r in found if r["generated_at"] is not None}
    for kind in kinds:
        if kind in newest:
            return DatasetPick(source, kind, newest[kind])
    raise NoDataError(f"no order dataset matches source {source!r}")


def dataset_rows(order_docs: DataFrame, pick: DatasetPick) -> DataFrame:
    return order_docs.filter(
        (F.col("dataset") == F.lit(pick.dataset))
        & (F.col("generated_at") == F.lit(pick.generated_at))
    )


def read_order_dataset(spark: SparkSession, tables_dir: str, source: str = "auto") -> tuple[DataFrame, DatasetPick]:
    """Documents of the dataset a source setting picks, and the pick itself."""
    docs = read_table(spark, tables_dir, "order_docs")
    pick = pick_dataset(docs, source)
    return dataset_rows(docs, pick), pick
