"""Crawl accounting and raw ingest from the recorded API responses.

The response log has one row per HTTP attempt. ``paged_scan`` turns valid
pages into records; ``fetch_attempts`` summarises how a crawl went;
``missing_required_keys`` and ``required_key_coverage`` check record shapes;
``ingest_raw`` rebuilds one run's resources as raw snapshots, validating each
before it is written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.operators.checks import enforce
from ordersmith.operators.sequence import sequence_within_groups
from ordersmith.session import prepare
from ordersmith.sources.api_pages import (
    MAX_ATTEMPTS,
    REQUIRED_KEYS,
    missing_keys,
    paged_scan,
    record_id,
    required_keys_column,
    unique_responses,
    with_records,
)
from ordersmith.sources.tables import latest_snapshot, read_table
from ordersmith.sources.typed_records import typed_records, unreadable_values

# Resources are ingested in this order; the first failing one stops the run.
INGEST_ORDER = ("carts", "users", "products")
# Columns of the stored raw snapshots; the last two are folders.
RAW_SCHEMA = "record_pos bigint, id bigint, record string, extracted_at timestamp, resource string, snapshot_ts timestamp"


class IngestError(RuntimeError):
    """A resource of the crawl run failed validation."""


def fetch_attempts(pages: DataFrame) -> DataFrame:
    """Per crawl run and resource: pages, attempts, failures, waits, invalid
    bodies, records and duplicated log rows."""
    keys = ["run_id", "resource"]
    logged = pages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    attempts = with_records(unique_responses(pages)).select(*keys, "skip", "response_id", "status", "attempt", "records")
    every = unique_responses(pages)
    failed = (F.col("status").isNull()) | (F.col("status") != 200)
    wait = F.when(failed & (F.col("attempt") < MAX_ATTEMPTS), F.pow(F.lit(2), F.col("attempt") - 1).cast("long"))
    per_run = every.groupBy(*keys).agg(
        F.countDistinct("skip").alias("pages"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(failed, F.lit(1))).alias("failed_attempts"),
        F.coalesce(F.sum(wait), F.lit(0).cast("long")).alias("backoff_seconds"),
    )
    retried = (
        every.groupBy(*keys, "skip")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("retried_pages"))
    )
    invalid = attempts.groupBy(*keys).agg(F.count(F.when(F.col("records").isNull(), F.lit(1))).alias("invalid_bodies"))
    records = paged_scan(pages).groupBy(*keys).agg(F.count(F.lit(1)).alias("records"))
    return (
        per_run.join(retried, keys, "left")
        .join(invalid, keys, "left")
        .join(records, keys, "left")
        .join(logged, keys)
        .select(
            *keys,
            "pages",
            "attempts",
            "failed_attempts",
            F.coalesce("retried_pages", F.lit(0).cast("long")).alias("retried_pages"),
            "backoff_seconds",
            F.coalesce("invalid_bodies", F.lit(0).cast("long")).alias("invalid_bodies"),
            F.coalesce("records", F.lit(0).cast("long")).alias("records"),
            (F.col("rows") - F.col("attempts")).alias("logged_twice"),
            "first_fetch",
            "last_fetch",
        )
    )


def missing_required_keys(records: DataFrame) -> DataFrame:
    """Records lacking a required key; a key with a null value is present."""
    return (
        records.select("run_id", "resource", "skip", "record_index", "id", missing_keys(records).alias("missing_keys"))
        .filter(F.size("missing_keys") > 0)
    )


def required_key_coverage(records: DataFrame) -> DataFrame:
    """Per run, resource and required key: records carrying it, null-valued, lacking it."""
    keys = F.json_object_keys(F.col("record"))
    per_field = records.select(
        "run_id",
        "resource",
        "record",
        keys.alias("keys"),
        F.explode(required_keys_column()[F.col("resource")]).alias("field"),
    )
    has = F.coalesce(F.array_contains(F.col("keys"), F.col("field")), F.lit(False))
    value = F.expr("get_json_object(record, concat('$.', field))")
    return per_field.groupBy("run_id", "resource", "field").agg(
        F.count(F.when(has, F.lit(1))).alias("present"),
        F.count(F.when(has & value.isNull(), F.lit(1))).alias("null_valued"),
        F.count(F.when(~has, F.lit(1))).alias("missing"),
    )


def _run_pages(pages: DataFrame, run_id: int) -> DataFrame:
    return pages.filter(F.col("run_id") == F.lit(run_id))


def resource_failures(pages: DataFrame, run_id: int, resources: tuple[str, ...] = INGEST_ORDER) -> dict[str, str | None]:
    """Why each of the resources of the run fails validation (None when it passes).

    One small action per check family; every check is an aggregate per resource."""
    pages = pages.filter(F.col("resource").isin(*resources))
    run = unique_responses(_run_pages(pages, run_id))
    answered = run.filter(F.col("status") == 200).select("resource", "skip").distinct()
    unanswered = run.select("resource", "skip").distinct().join(answered, ["resource", "skip"], "left_anti")
    ok = with_records(run)
    invalid = ok.filter(F.col("records").isNull()).select("resource").distinct()
    recs = paged_scan(_run_pages(pages, run_id))
    lacking = missing_required_keys(recs).select("resource").distinct()
    dup_ids = recs.groupBy("resource", "id").count().filter("count > 1").select("resource").distinct()
    counted = recs.groupBy("resource").count()
    found = (
        unanswered.select("resource", F.lit("a requested page has no status-200 response").alias("why"))
        .unionByName(invalid.select("resource", F.lit("a body is not valid JSON or lacks its array").alias("why")))
        .unionByName(lacking.select("resource", F.lit("a record lacks a required key").alias("why")))
        .unionByName(dup_ids.select("resource", F.lit("an id occurs twice").alias("why")))
        .groupBy("resource")
        .agg(F.min("why").alias("why"))
        .collect()
    )
    reasons = {r["resource"]: r["why"] for r in found}
    counts = {r["resource"]: r["count"] for r in counted.collect()}
    out = {}
    for resource in resources:
        if resource in reasons:
            out[resource] = reasons[resource]
        elif counts.get(resource, 0) == 0:
            out[resource] = "no records"
        else:
            out[resource] = None
    return out


def latest_run(pages: DataFrame) -> int:
    row = pages.agg(F.max("run_id").alias("r")).first()
    if row is None or row["r"] is None:
        raise IngestError("no crawl run recorded")
    return row["r"]


def passing_resources(failures: dict[str, str | None]) -> list[str]:
    """Resources up to (not including) the first failing one, in ingest order."""
    passing = []
    for resource in failures:
        if failures[resource] is not None:
            break
        passing.append(resource)
    return passing


def ingest_records(pages: DataFrame, run_id: int, resources: list[str]) -> DataFrame:
    """Records of the given resources of one run, numbered from 0 in skip, then array order."""
    run = unique_responses(_run_pages(pages, run_id))
    ok = (
        with_records(run)
        .filter(F.col("resource").isin(resources) & F.col("records").isNotNull())
        .select("resource", "skip", "run_started_at", "records", F.size("records").alias("n"))
    )
    offsets = sequence_within_groups(ok.drop("records"), ["resource"], ["skip"], F.col("n"), "page_offset")
    pos = ok.join(offsets.select("resource", "skip", "page_offset"), ["resource", "skip"])
    return pos.select(
        "resource", "page_offset", "run_started_at", F.posexplode("records").alias("i", "record")
    ).select(
        "resource",
        (F.col("page_offset") + F.col("i")).alias("record_pos"),
        record_id(F.col("record")).alias("id"),
        "record",
        F.col("run_started_at").alias("extracted_at"),
    )


def ingest_raw(pages: DataFrame, run_id: int | None = None) -> tuple[DataFrame, dict[str, str | None]]:
    """Records of every resource that passes, stopping at the first failure,
    and the per-resource failure reasons."""
    run_id = latest_run(pages) if run_id is None else run_id
    failures = resource_failures(pages, run_id)
    passing = passing_resources(failures)
    return ingest_records(pages, run_id, passing), failures


def endpoints(pages: DataFrame) -> dict[str, str]:
    """The full address of each resource's collection, without the query of its pages."""
    addresses = pages.groupBy("resource").agg(F.min(F.split("url", r"\?")[0]).alias("address"))
    return {r["resource"]: r["address"] for r in addresses.collect()}


def write_raw_snapshots(records: DataFrame, out_root: str, addresses: dict[str, str]) -> DataFrame:
    """Append each resource's records as a new ``snapshot_ts`` partition of
    ``<out_root>/raw`` and a manifest row per resource, with the address it came
    from; earlier snapshots stay, those of the same crawl included.
    Returns the manifest rows."""
    stamp = _dt.datetime.now(_dt.timezone.utc)
    location = f"{out_root.rstrip('/')}/raw"
    staged = records.withColumn("snapshot_ts", F.lit(stamp).cast("timestamp"))
    staged.write.mode("append").partitionBy("resource", "snapshot_ts").parquet(location)
    written = records.sparkSession.read.schema(RAW_SCHEMA).parquet(location).filter(F.col("snapshot_ts") == F.lit(stamp))
    named = F.create_map(*[F.lit(x) for pair in addresses.items() for x in pair])
    manifest = written.groupBy("resource", "extracted_at").agg(F.count(F.lit(1)).alias("record_count")).select(
        "resource",
        named[F.col("resource")].alias("endpoint"),
        "record_count",
        "extracted_at",
        F.lit(stamp).cast("timestamp").alias("snapshot_ts"),
        F.lit(location).alias("location"),
    )
    manifest.coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/manifests/raw")
    return manifest


def read_raw_snapshot(spark: SparkSession, out_root: str, resource: str) -> DataFrame:
    """The newest written snapshot of a resource as its typed table; fails if an id,
    a quantity or a price in it is no number."""
    prepare(spark)
    stored = spark.read.schema(RAW_SCHEMA).parquet(f"{out_root.rstrip('/')}/raw").filter(F.col("resource") == resource)
    typed = typed_records(latest_snapshot(stored), resource)
    enforce(unreadable_values(typed), f"unreadable values in {resource}")
    return typed.drop("unreadable")


def ingest_run(pages: DataFrame, out_root: str, run_id: int | None = None, resources: tuple[str, ...] = INGEST_ORDER) -> DataFrame:
    """Rebuild the resources of one crawl run (default: the latest) from the response
    log and write each one before the first that fails as a new raw snapshot with a
    manifest row; then raise if one failed. Returns the manifest rows."""
    run = latest_run(pages) if run_id is None else run_id
    failures = resource_failures(pages, run, resources)
    passing = passing_resources(failures)
    manifest = None
    if passing:
        manifest = write_raw_snapshots(ingest_records(pages, run, passing), out_root, endpoints(_run_pages(pages, run)))
    for resource, why in failures.items():
        if why is not None:
            raise IngestError(f"run {run}: {resource} failed: {why}")
    return manifest


def run_ingest(spark: SparkSession, tables_dir: str, out_root: str, run_id: int | None = None) -> DataFrame:
    """Ingest one crawl run of the response log in ``tables_dir``."""
    return ingest_run(read_table(spark, tables_dir, "api_pages"), out_root, run_id)


# Entry points over a folder of tables.


def paged_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paged_scan(read_table(spark, tables_dir, "api_pages"))


def fetch_attempts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_attempts(read_table(spark, tables_dir, "api_pages"))


def missing_required_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_required_keys(paged_scan_query(spark, tables_dir))


def required_key_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_key_coverage(paged_scan_query(spark, tables_dir))


def ingest_raw_query(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    records, _ = ingest_raw(read_table(spark, tables_dir, "api_pages"), run_id)
    return records


__all__ = [
    "REQUIRED_KEYS",
    "fetch_attempts",
    "ingest_raw",
    "missing_required_keys",
    "paged_scan",
    "required_key_coverage",
]


def extract_resource(spark: SparkSession, resource: str, options: dict, out_root: str) -> DataFrame:
    """Fetch one collection through the ``shop_api`` source, validate it and write
    it as a new raw snapshot; returns the manifest row. An unknown resource,
    an empty collection, a missing required key or a repeated id fails the
    resource before anything is written. The fetched records are staged once,
    so the checks and the write do not fetch the API again."""
    import uuid

    from ordersmith.sources import rest_api

    if resource not in REQUIRED_KEYS:
        raise ValueError(f"unknown resource {resource!r}")
    rest_api.register(spark)
    started = _dt.datetime.now(_dt.timezone.utc)
    fetched = spark.read.format("shop_api").options(**options).option("resource", resource).load()
    staging = f"{out_root.rstrip('/')}/_staging/{resource}-{uuid.uuid4().hex}"
    fetched.write.parquet(staging)
    records = spark.read.parquet(staging)
    if records.isEmpty():
        raise IngestError(f"{resource}: the collection returned no records")
    enforce(missing_required_keys(records.withColumn("run_id", F.lit(None).cast("long"))), "missing_required_keys")
    enforce(records.groupBy("id").count().filter("count > 1"), "duplicate_record_ids")
    rows = records.select(
        "resource",
        (F.col("skip") + F.col("record_index")).alias("record_pos"),
        "id",
        "record",
        F.lit(started).cast("timestamp").alias("extracted_at"),
    )
    address = "/".join(part.strip("/") for part in (options.get("base_url", ""), resource) if part)
    return write_raw_snapshots(rows, out_root, {resource: address})


def extract_all(spark: SparkSession, options: dict, out_root: str) -> list:
    """Extract carts, users and products in that order; a failure stops the run and
    leaves the snapshots already written in place."""
    return [extract_resource(spark, r, options, out_root).collect()[0].asDict() for r in INGEST_ORDER]


# Crawl accounting stated in SQL (DuckDB JSON functions) over the tables, for checking.
_VALID_PAGES_SQL = """
u AS (SELECT DISTINCT * FROM api_pages),
v AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_extract(body, '$.' || resource) END AS arr FROM u
),
ok AS (SELECT *, coalesce(json_type(arr) = 'ARRAY', false) AS valid FROM v)"""

FETCH_ATTEMPTS_SQL = "WITH " + _VALID_PAGES_SQL + """,
logged AS (
  SELECT run_id, resource, count(*) AS rows, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM api_pages GROUP BY run_id, resource
),
per AS (
  SELECT run_id, resource, count(DISTINCT skip) AS pages, count(*) AS attempts,
         count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed_attempts,
         coalesce(sum(CASE WHEN (status IS NULL OR status <> 200) AND attempt < 4
                           THEN CAST(pow(2, attempt - 1) AS BIGINT) END), 0) AS backoff_seconds,
         count(*) FILTER (WHERE status = 200 AND NOT valid) AS invalid_bodies,
         coalesce(sum(CASE WHEN valid THEN json_array_length(arr) END), 0) AS records
  FROM ok GROUP BY run_id, resource
),
retried AS (
  SELECT run_id, resource, count(*) FILTER (WHERE n > 1) AS retried_pages
  FROM (SELECT run_id, resource, skip, count(*) AS n FROM u GROUP BY 1, 2, 3) GROUP BY 1, 2
)
SELECT p.run_id, p.resource, p.pages, p.attempts, p.failed_attempts, r.retried_pages, p.backoff_seconds,
       p.invalid_bodies, p.records, l.rows - p.attempts AS logged_twice, l.first_fetch, l.last_fetch
FROM per p JOIN retried r USING (run_id, resource) JOIN logged l USING (run_id, resource)
"""

_RECORDS_SQL = "WITH " + _VALID_PAGES_SQL + """,
recs AS (
  SELECT run_id, resource, skip, unnest(generate_series(0, CAST(json_array_length(arr) AS BIGINT) - 1)) AS record_index,
         unnest(CAST(arr AS JSON[])) AS record
  FROM ok WHERE valid
),
req AS (
  SELECT * FROM (VALUES ('carts', ['id', 'userId', 'products']), ('users', ['id', 'firstName', 'lastName', 'email']),
                        ('products', ['id', 'title', 'category', 'price'])) AS t(resource, keys)
),
keyed AS (
  SELECT r.*, req.keys AS required, json_keys(r.record) AS present_keys,
         json_extract_string(r.record, '$.id') AS id_text
  FROM recs r JOIN req USING (resource)
)"""

MISSING_REQUIRED_KEYS_SQL = _RECORDS_SQL + """
SELECT run_id, resource, skip, CAST(record_index AS INTEGER) AS record_index,
       CASE WHEN TRY_CAST(id_text AS DECIMAL(38, 6)) = floor(TRY_CAST(id_text AS DECIMAL(38, 6)))
            THEN CAST(TRY_CAST(id_text AS DECIMAL(38, 6)) AS BIGINT) END AS id,
       list_filter(required, lambda k: NOT list_contains(present_keys, k)) AS missing_keys
FROM keyed
WHERE len(list_filter(required, lambda k: NOT list_contains(present_keys, k))) > 0
"""

REQUIRED_KEY_COVERAGE_SQL = _RECORDS_SQL + """,
fields AS (SELECT run_id, resource, record, present_keys, unnest(required) AS field FROM keyed)
SELECT run_id, resource, field,
       count(*) FILTER (WHERE list_contains(present_keys, field)) AS present,
       count(*) FILTER (WHERE list_contains(present_keys, field)
                        AND json_type(json_extract(record, '$.' || field)) = 'NULL') AS null_valued,
       count(*) FILTER (WHERE NOT list_contains(present_keys, field)) AS missing
FROM fields GROUP BY run_id, resource, field
"""
