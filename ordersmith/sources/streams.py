"""Reading a table as a stream of files.

A table folder that keeps receiving files (``<name>.parquet/`` holding many
parts) is streamed as is. A table stored as one file is streamed from its
parent folder with a file-name filter. Either way the schema comes from the
table, so the stream does not infer it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.session import is_folder, prepare


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    prepare(spark)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
