"""File-source streams over the Parquet tables, and a runner that processes what has arrived."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from canopy.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a streaming DataFrame with the table's schema.

    A table stored as a folder of part files streams new files as they land; a
    table stored as one file streams that file from its parent folder.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint, process everything available now, and wait for it to finish."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path is not None else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
    return q
