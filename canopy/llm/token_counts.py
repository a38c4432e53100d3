"""Token counts of the documents in flat token files that have no index.

A token file is a plain run of token ids in which an end-of-document id closes
each document. Files are read in blocks cut at any place. Each block is searched
for the end id at once in NumPy; a prefix scan over the blocks of a file then adds
up their lengths and carries the last end on, which stitches documents that cross
block borders. Only the positions of the ends leave a block.

Tokens after a file's last end id are reported as a document that has not ended. An
empty or null block has no tokens. Rows that repeat a block count twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.texts import column, written

TOKEN_BYTES = 2
# A task reads about this many bytes of token files.
TASK_BYTES = 128_000_000


def open_shared(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_token_files(
    spark: SparkSession,
    path: str | list[str],
    block_tokens: int = 1 << 20,
    token_bytes: int = TOKEN_BYTES,
    open_file: Callable[[str], BinaryIO | pa.NativeFile] = open_shared,
) -> DataFrame:
    """Blocks (file, block, tokens) of flat little-endian token files of any size.

    Tasks open the files by their URIs with ``open_file`` and read only the ranges of their blocks.
    In a store where that fails, Spark loads each file whole, which it refuses above 2 GB; an
    ``open_file`` made for the store lifts that limit.
    """
    files = spark.read.format("binaryFile").load(path)
    size = block_tokens * token_bytes
    last = F.greatest(F.ceil(F.col("length") / size) - 1, F.lit(0))
    block = F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block")

    def try_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in column(batch, "uri").to_pylist():
                try:
                    open_file(uri).close()
                except (OSError, ValueError, NotImplementedError):
                    continue
                yield pa.RecordBatch.from_arrays([pa.array([uri])], ["uri"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, uri, length, k in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open_file(uri) as source:
                    source.seek(k * size)
                    tokens = source.read(min(size, length - k * size))
                if len(tokens) != min(size, length - k * size):
                    raise OSError(f"{file} ended within block {k}")
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([k]), pa.array([tokens], pa.binary())], ["file", "block", "tokens"])

    uri = F.col("_metadata.file_path").alias("uri")
    if files.select(uri).limit(1).mapInArrow(try_open, "uri string").isEmpty():
        blocks = files.select(F.col("path").alias("file"), "content", block)
        return blocks.select("file", "block", F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("tokens"))
    total = files.agg(F.sum("length")).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    ranges = files.select(F.col("path").alias("file"), uri, "length", block).repartition(tasks)
    return ranges.mapInArrow(read, "file string, block bigint, tokens binary")


def count_document_tokens(blocks: DataFrame, end_id: int, token_bytes: int = TOKEN_BYTES) -> DataFrame:
    """file, start (position of the first token), n_tokens (without the end id) and ended, for every document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(b.as_py() or b"", f"<u{token_bytes}") for b in column(batch, "tokens")]
            ends = pa.array([np.flatnonzero(t == end_id) for t in tokens], pa.list_(pa.int64()))
            columns = [column(batch, "file"), column(batch, "block"), pa.array([len(t) for t in tokens], pa.int64()), ends]
            yield pa.RecordBatch.from_arrays(columns, ["file", "block", "n", "ends"])

    found = blocks.select("file", F.col("block").cast("bigint").alias("block"), "tokens").mapInArrow(search, "file string, block bigint, n bigint, ends array<bigint>")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "document-ends")
    # The scan over a file's blocks takes two numbers of each; the positions stay where they are.
    order = Window.partitionBy("file").orderBy("block", "row")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    heads = found.select("file", "block", "row", "n", F.get("ends", F.size("ends") - 1).alias("last_end"))
    heads = heads.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    heads = heads.withColumn("last_end", F.col("offset") + F.col("last_end"))
    heads = heads.withColumn("carried", F.coalesce(F.max("last_end").over(before) + 1, F.lit(0)))
    heads = heads.withColumn("final", F.lead("row").over(order).isNull())
    found = found.join(heads.select("row", "offset", "last_end", "carried", "final"), "row")
    # A file's last block gets one more, open end if tokens follow the last end id.
    open_end = F.col("final") & (F.coalesce(F.col("last_end") + 1, F.col("carried")) < F.col("offset") + F.col("n"))
    stops = F.transform("ends", lambda e: F.struct(e.alias("at"), F.lit(True).alias("ended")))
    rest = F.array(F.struct(F.col("n").alias("at"), F.lit(False).alias("ended")))
    found = found.withColumn("stops", F.when(open_end, F.concat(stops, rest)).otherwise(stops))
    docs = found.select("file", "offset", "carried", "ends", F.posexplode("stops").alias("k", "stop"))
    start = F.when(F.col("k") == 0, F.col("carried")).otherwise(F.col("offset") + F.get("ends", F.col("k") - 1) + 1)
    return docs.select("file", start.alias("start"), (F.col("offset") + F.col("stop.at") - start).alias("n_tokens"), F.col("stop.ended").alias("ended"))
