"""Applying order datasets from a stream, with one result whatever order their rows arrive in.

A dataset is the rows sharing ``dataset`` and ``generated_at``. Micro-batches of
``order_docs`` rows are staged, partitioned by dataset, so that computing a
dataset reads only its own files. A dataset is computed once a newer one has
arrived or the stream has been drained, and again whenever more of its rows
arrive. Its tables are kept, and what is published has, for each key, the row of
the newest dataset that passes the gates, or else the row from before the
stream began. So an older dataset that comes late overwrites nothing newer, and
one that fails after a late row is withdrawn.

The ``applied`` log is written after publishing. A run that stops earlier repeats
the work, which gives the same tables. While a stream runs, nothing else should
publish to its warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ordersmith.operators.upsert import keyed_upsert
from ordersmith.plans.quality import analytics_gates
from ordersmith.session import path_exists, setting
from ordersmith.sources.tables import DatasetPick, dataset_rows
from ordersmith.sources.warehouse import CUSTOMER_TABLE, ORDER_TABLE, Warehouse, stage

KEYS = {CUSTOMER_TABLE: "customer_id", ORDER_TABLE: "order_id"}
APPLIED = "dataset string, generated_at timestamp, outcome string, documents long, run string, version long, violations long"

OPEN_FILES = 8  # datasets that a task writes at once; rows of others are sorted first
BLOCK_BYTES = 32 << 20  # what it holds of each


class DatasetApplier:
    """Keeps warehouse tables at the newest passing datasets of a stream.

    ``analyse`` turns the documents of one dataset into its tables, by name;
    ``publish`` stores the merged tables and returns what ``Warehouse.publish`` does.
    """

    def __init__(self, spark: SparkSession, state_root: str, warehouse: Warehouse,
                 analyse: Callable[[DataFrame], dict[str, DataFrame]], publish: Callable[[dict[str, DataFrame]], dict]):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.warehouse = warehouse
        self.analyse = analyse
        self.publish = publish

    def _log(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; of a repeated one, only one attempt is read."""
        attempt = f"a{uuid.uuid4().hex}"
        writer = batch.write.partitionBy("dataset", "generated_at").option("parquet.block.size", str(BLOCK_BYTES))
        # With a file open for each of a few datasets, tasks need not sort their rows by dataset in memory.
        with setting(batch.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
            writer.parquet(f"{self.root}/staged/batch={batch_id}/attempt={attempt}")
        self._log("batches", [(batch_id, attempt)], "batch long, attempt string")

    def _staged(self, schema: StructType) -> DataFrame:
        whole = StructType(list(schema.fields)).add("batch", LongType()).add("attempt", StringType())
        one = self.spark.read.parquet(f"{self.root}/batches").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return self.spark.read.schema(whole).parquet(f"{self.root}/staged").join(F.broadcast(one), ["batch", "attempt"], "left_semi")

    def _last_runs(self) -> dict[tuple, Row]:
        """The latest log row of each dataset, the one that covers most documents."""
        if not path_exists(self.spark, f"{self.root}/applied"):
            return {}
        log = self.spark.read.parquet(f"{self.root}/applied")
        last = log.groupBy("dataset", "generated_at").agg(F.max_by(F.struct(*log.columns), "documents").alias("r")).select("r.*")
        return {(r["dataset"], r["generated_at"]): r for r in last.collect()}

    def apply_ready(self, schema: StructType, drained: bool) -> None:
        """Compute datasets that are new or have grown, then publish the merged tables once."""
        if not path_exists(self.spark, f"{self.root}/batches"):
            return
        staged = self._staged(schema).drop("batch", "attempt")
        found = staged.where("dataset is not null and generated_at is not null").groupBy("dataset", "generated_at").count()
        found = found.orderBy("generated_at", "dataset").collect()
        runs, fresh, changed = self._last_runs(), [], False
        for name, generated_at, documents in found:
            last = runs.get((name, generated_at))
            if last and last["documents"] == documents or not drained and generated_at == found[-1]["generated_at"]:
                continue
            run = uuid.uuid4().hex
            docs = dataset_rows(staged, DatasetPick(name, name, generated_at))
            broken = stage(self._violations(docs), f"{self.root}/quarantine/run=r{run}").count()
            if not broken:
                for table, rows in self.analyse(docs).items():
                    rows.write.parquet(f"{self.root}/analytics/{table}/run=r{run}")
            outcome = "quarantined" if broken else "applied"
            changed |= not broken or bool(last and last["outcome"] == "applied")
            row = Row(dataset=name, generated_at=generated_at, outcome=outcome, documents=documents, run=f"r{run}", violations=broken)
            runs[name, generated_at] = row
            fresh.append(row)
        if fresh:
            version = self.publish(self._merged(list(runs.values())))["version"] if changed else 0
            self._log("applied", [(*r[:5], version, r["violations"]) for r in fresh], APPLIED)

    def _merged(self, runs: list[Row]) -> dict[str, DataFrame]:
        """Per key, the row of the newest passing dataset, else the one from before the stream."""
        passing = [(r["run"], r["generated_at"], r["dataset"]) for r in runs if r["outcome"] == "applied"]
        passing = self.spark.createDataFrame(passing, "run string, generated_at timestamp, dataset string")
        merged = {}
        for table, before in zip((CUSTOMER_TABLE, ORDER_TABLE), self._before()):
            if path_exists(self.spark, f"{self.root}/analytics/{table}"):
                # Broadcast, as a join by run would bring all rows of a dataset to one task.
                rows = self.spark.read.parquet(f"{self.root}/analytics/{table}").join(F.broadcast(passing), "run")
                newest = F.max_by(F.struct(*before.columns), F.struct("generated_at", "dataset")).alias("newest")
                rows = rows.groupBy(F.col(KEYS[table]).alias("__key")).agg(newest).select("newest.*")
                merged[table] = keyed_upsert(before, rows, KEYS[table])
        return merged

    def _before(self) -> tuple[DataFrame, DataFrame]:
        """The warehouse tables of the version that was current when the stream first published."""
        if not path_exists(self.spark, f"{self.root}/before"):
            self._log("before", [(self.warehouse.version(),)], "version long")
        return self.warehouse.tables(self.spark.read.parquet(f"{self.root}/before").first()["version"])

    @staticmethod
    def _violations(docs: DataFrame) -> DataFrame:
        gates = analytics_gates(docs)
        cast = gates["cast_violations"].withColumnRenamed("field", "reason")
        return cast.select("table_name", "dataset", "snapshot_ts", "record_pos", "id", "reason").unionByName(gates["empty_baskets"])

    def run(self, docs_stream: DataFrame, checkpoint_path: str, available_now: bool = True) -> None:
        """Run the stream until it is drained (or forever), applying datasets as they complete."""
        schema = docs_stream.schema

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            self.stage(batch, batch_id)
            self.apply_ready(schema, drained=False)

        writer = docs_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        writer.start().awaitTermination()
        if available_now:
            self.apply_ready(schema, drained=True)
