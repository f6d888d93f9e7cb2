"""Tell the rows of a table of documents apart, whatever their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BATCH_ROWS = 2_000  # whole texts handed to Python at once


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands rows to Python ``BATCH_ROWS`` at a time or fewer, so that workers stay small."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) <= BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs


def content_hash(docs: DataFrame) -> Column:
    """A number that only rows equal in every column share. Types without a hash, as maps, count by their JSON text."""
    plain = {f.name: not any(kind in f.dataType.simpleString() for kind in ("map<", "variant")) for f in docs.schema}
    columns = [F.col(f"`{c}`") if plain[c] else F.to_json(F.struct(f"`{c}`")) for c in docs.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])  # the hash itself skips nulls


def row_key(docs: DataFrame) -> Column:
    """A key for each row of ``docs`` that sorts by doc_id; never null, and shared only by rows equal in every column."""
    return F.struct(F.col("doc_id"), content_hash(docs).alias("content"))
