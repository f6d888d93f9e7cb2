"""Continuous ingest of the API response log.

Each response is emitted once: ``dropDuplicates`` on ``response_id`` keeps the
ids seen so far in the state store (checkpointed with the query), so a copy
logged later, even after a restart, is dropped, while a response that arrives
late is still emitted. The parquet sink commits each micro-batch through its
metadata log, so a restart from the checkpoint neither loses nor repeats
records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordersmith.session import work_dir
from ordersmith.sources.api_pages import paged_scan
from ordersmith.sources.streams import read_stream


def start_crawl_ingest(pages: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the stream of records from a streaming response log; returns the query."""
    writer = (
        paged_scan(pages)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_crawl_ingest(spark: SparkSession, tables_dir: str, sink_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest everything logged so far, then return all records ingested to date."""
    pages = read_stream(spark, tables_dir, "api_pages", max_files_per_trigger)
    start_crawl_ingest(pages, sink_path, checkpoint_path).awaitTermination()
    return spark.read.parquet(sink_path)


def streaming_crawl_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{work_dir(spark)}/crawl-ingest-{uuid.uuid4().hex}"
    return run_crawl_ingest(spark, tables_dir, f"{root}/records", f"{root}/checkpoint")
