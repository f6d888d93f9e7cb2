"""Where datasets come from, and how the warehouse grew: reports on the logs of written snapshots and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.sequence import carry_forward
from ordersmith.sources.tables import RAW_TABLES, read_table

ORDER_DATASETS = ("enriched_orders", "synthetic_orders")
ANALYTICS = ("customer_analytics", "order_analytics")


def _links(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, resource, source_id) for every source that a snapshot names."""
    named = snapshots.select("snapshot_id", "resource", F.explode("sources").alias("s"))
    return named.select("snapshot_id", "resource", F.col("s.snapshot_id").alias("source_id")).where("source_id is not null")


def _listed(ids: F.Column, which: F.Column | None = None) -> F.Column:
    found = F.collect_set(ids if which is None else F.when(which, ids))
    return F.sort_array(found)


def dataset_lineage(manifest: DataFrame) -> DataFrame:
    """For each order dataset, the raw snapshots it was built from, sources that are
    no longer listed, and the analytics built from it, as sorted arrays of ids."""
    snapshots = manifest.dropDuplicates(["snapshot_id"])
    datasets = snapshots.where(F.col("resource").isin(*ORDER_DATASETS))
    kinds = snapshots.select(F.col("snapshot_id").alias("source_id"), F.col("resource").alias("kind"), F.lit(True).alias("listed"))
    sources = _links(datasets).join(kinds, "source_id", "left").groupBy("snapshot_id").agg(
        _listed(F.col("source_id"), F.col("kind").isin(*RAW_TABLES)).alias("raw_snapshots"),
        _listed(F.col("source_id"), F.col("listed").isNull()).alias("missing_sources"),
    )
    analytics = _links(snapshots.where(F.col("resource").isin(*ANALYTICS))).groupBy(F.col("source_id").alias("dataset_id")).agg(
        _listed(F.col("snapshot_id")).alias("analytics_snapshots")
    )
    none = F.array().cast("array<bigint>")
    return datasets.join(sources, "snapshot_id", "left").withColumnRenamed("snapshot_id", "dataset_id").join(analytics, "dataset_id", "left").select(
        "dataset_id", "resource", "written_at",
        *[F.coalesce(c, none).alias(c) for c in ("raw_snapshots", "missing_sources", "analytics_snapshots")],
    )


DATASET_LINEAGE_SQL = """
WITH m AS (SELECT DISTINCT ON (snapshot_id) * FROM snapshot_manifest),
links AS (
  SELECT DISTINCT snapshot_id, resource, s.snapshot_id AS source_id FROM (SELECT snapshot_id, resource, unnest(sources) AS s FROM m)
  WHERE s.snapshot_id IS NOT NULL
),
kinds AS (SELECT l.*, k.resource AS kind, k.snapshot_id IS NOT NULL AS listed FROM links l LEFT JOIN m k ON l.source_id = k.snapshot_id)
SELECT snapshot_id AS dataset_id, resource, written_at,
  coalesce((SELECT list(source_id ORDER BY source_id) FROM kinds k
            WHERE k.snapshot_id = m.snapshot_id AND kind IN ('carts', 'users', 'products')), []) AS raw_snapshots,
  coalesce((SELECT list(source_id ORDER BY source_id) FROM kinds k WHERE k.snapshot_id = m.snapshot_id AND NOT listed), []) AS missing_sources,
  coalesce((SELECT list(l.snapshot_id ORDER BY l.snapshot_id) FROM links l
            WHERE l.source_id = m.snapshot_id AND l.resource IN ('customer_analytics', 'order_analytics')), []) AS analytics_snapshots
FROM m WHERE resource IN ('enriched_orders', 'synthetic_orders')
"""


def prunable_snapshots(manifest: DataFrame, keep: int = 1) -> DataFrame:
    """Snapshots that can be deleted: neither among the newest ``keep`` of their
    resource nor a source, direct or through others, of a snapshot that stays."""
    if keep < 1:
        raise ValueError("keep must be at least 1")
    from pyspark.sql import Window

    snapshots = manifest.dropDuplicates(["snapshot_id"]).checkpoint()
    newest = Window.partitionBy("resource").orderBy(F.desc("written_at"), F.desc("snapshot_id"))
    kept = snapshots.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= keep).select("snapshot_id").checkpoint()
    links = _links(snapshots).select("snapshot_id", "source_id").distinct().checkpoint()
    fresh = kept
    while not fresh.isEmpty():  # as many rounds as the longest chain of sources
        found = links.join(fresh, "snapshot_id", "left_semi").select(F.col("source_id").alias("snapshot_id")).distinct()
        fresh = found.join(kept, "snapshot_id", "left_anti").checkpoint()
        kept = kept.union(fresh)
    return snapshots.join(kept, "snapshot_id", "left_anti").select("snapshot_id", "resource", "path", "written_at", "record_count")


def prune_manifest(manifest: DataFrame, location: str, keep: int = 1) -> DataFrame:
    """Write the manifest without its prunable snapshots to a new location; returns those."""
    gone = prunable_snapshots(manifest, keep).checkpoint()
    manifest.join(gone, "snapshot_id", "left_anti").select(*manifest.columns).write.mode("errorifexists").parquet(location)
    return gone


PRUNABLE_SNAPSHOTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT ON (snapshot_id) * FROM snapshot_manifest),
links AS (SELECT snapshot_id, s.snapshot_id AS source_id FROM (SELECT snapshot_id, unnest(sources) AS s FROM m) WHERE s.snapshot_id IS NOT NULL),
kept(id) AS (
  SELECT snapshot_id FROM (
    SELECT snapshot_id, row_number() OVER (PARTITION BY resource ORDER BY written_at DESC, snapshot_id DESC) AS place FROM m) WHERE place = 1
  UNION SELECT source_id FROM links JOIN kept ON links.snapshot_id = kept.id
)
SELECT snapshot_id, resource, path, written_at, record_count FROM m WHERE snapshot_id NOT IN (SELECT id FROM kept)
"""


def warehouse_version_history(versions: DataFrame) -> DataFrame:
    """The published versions with the rows that each table held in them: a version
    that didn't write a table has it as the published version before left it."""
    published = versions.where("published_at is not null").select("version", "kind", "published_at", "customer_rows", "order_rows")
    return carry_forward(published, ["version"], ["customer_rows", "order_rows"])


WAREHOUSE_VERSION_HISTORY_SQL = """
SELECT version, kind, published_at,
       last_value(customer_rows IGNORE NULLS) OVER (ORDER BY version) AS customer_rows,
       last_value(order_rows IGNORE NULLS) OVER (ORDER BY version) AS order_rows
FROM warehouse_versions WHERE published_at IS NOT NULL
"""


# Entry points over a folder of tables.


def dataset_lineage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset_lineage(read_table(spark, tables_dir, "snapshot_manifest"))


def prune_snapshots_query(spark: SparkSession, tables_dir: str, keep: int = 1) -> DataFrame:
    import uuid

    from ordersmith.session import work_dir

    location = f"{work_dir(spark)}/manifest-{uuid.uuid4().hex}"
    return prune_manifest(read_table(spark, tables_dir, "snapshot_manifest"), location, keep)


def warehouse_version_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_version_history(read_table(spark, tables_dir, "warehouse_versions"))
