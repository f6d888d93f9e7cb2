"""Snapshot files in the envelope format, and checks for required columns.

An envelope is one JSON document ``{"resource": ..., "record_count": n,
"records": [...], ...}``. It is read for compatibility with stores that keep
that format; a whole file is one task, so new snapshots are written as
splittable Parquet or JSON Lines instead. ``records`` that is not a list reads
as null by default, so it is rejected explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


class EnvelopeError(RuntimeError):
    """An envelope file whose ``records`` is not a list."""


class MissingColumnsError(RuntimeError):
    """Input that lacks required columns."""


def read_envelopes(spark: SparkSession, path: str, record_schema: StructType, default_resource: str = "orders") -> DataFrame:
    """One row per record of every envelope file under ``path``, typed by
    ``record_schema``, with the file's resource, the record's position in its
    file and the file name."""
    envelope = StructType([
        StructField("resource", StringType()),
        StructField("records", ArrayType(record_schema)),
        StructField("records_text", StringType()),
    ])
    raw = spark.read.schema(envelope).option("multiLine", "true").json(path)
    files = raw.select(
        F.coalesce(F.col("resource"), F.lit(default_resource)).alias("resource"),
        "records",
        F.col("_metadata.file_path").alias("source_file"),
    )
    bad = files.filter(F.col("records").isNull()).select("source_file").limit(5).collect()
    if bad:
        raise EnvelopeError(f"'records' is not a list in {', '.join(r['source_file'] for r in bad)}")
    return files.select("resource", "source_file", F.posexplode("records").alias("record_pos", "r")).select(
        "resource", "source_file", F.col("record_pos").cast("long").alias("record_pos"), "r.*"
    )


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail unless every required (possibly nested, dotted) column exists."""
    missing = []
    for name in required:
        schema = df.schema
        for part in name.split("."):
            field = next((f for f in schema.fields if f.name == part), None) if isinstance(schema, StructType) else None
            if field is None:
                missing.append(name)
                break
            schema = field.dataType.elementType if isinstance(field.dataType, ArrayType) else field.dataType
    if missing:
        raise MissingColumnsError(f"missing required columns: {sorted(missing)}")
    return df
