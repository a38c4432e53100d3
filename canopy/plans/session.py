"""Session-level helpers: lineage cuts, scratch folders under the checkpoint dir, size checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Frontier tables (one row per open tree node) are broadcast up to this many rows;
# beyond it the planner's shuffle join (with skew splitting) is used instead.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, n_rows: int | None = None, limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count (given, or counted now) is within ``limit``.

    Above the limit the planner's shuffle join is used instead, with AQE
    splitting skewed partitions. A table counted here is cached first, so the
    count computes it once and the join reads it from the cache.
    """
    if n_rows is None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        n_rows = df.count()
    return F.broadcast(df) if n_rows <= limit else df


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, or None."""
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for intermediate or output tables under the checkpoint dir."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for written tables")
    return f"{base.rstrip('/')}/canopy-{name}-{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's own tables and stream progress.

    It lies under the session's checkpoint dir (shared storage on a cluster).
    Only a local-mode session without one gets a local temporary folder.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; it names the shared folder for job tables")
        base = tempfile.mkdtemp(prefix="canopy-work-")
    return f"{base.rstrip('/')}/canopy-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame, rows_per_partition: int | None = None, min_partitions: int = 1) -> tuple[DataFrame, int]:
    """``cut_lineage`` that also returns the row count it computed on the way."""
    if checkpoint_dir(df.sparkSession) is None:
        return materialised(df, None, rows_per_partition, min_partitions)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    out = cached.coalesce(partitions_for(n, rows_per_partition, min_partitions)).checkpoint(eager=True)
    cached.unpersist()
    return out, n


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage with a reliable checkpoint when a checkpoint dir is set.

    The rows are cached and counted first, so the checkpoint write reads them
    from the cache instead of computing the plan again, and the checkpoint
    keeps only the partitions its row count calls for (``partitions_for``).
    """
    return checkpointed(df)[0]


def cut_with(df: DataFrame, *facts: Column) -> tuple[DataFrame, Row]:
    """``cut_lineage`` that also returns aggregates of the table, taken by the job that computes it."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    found = cached.agg(F.count("*").alias("_n_rows"), *facts).first()
    if checkpoint_dir(df.sparkSession) is None:
        return cached, found
    out = cached.coalesce(partitions_for(found["_n_rows"])).checkpoint(eager=True)
    cached.unpersist()
    return out, found


def materialised(
    df: DataFrame, rows_hint: int | None = None, rows_per_partition: int | None = None, min_partitions: int = 1
) -> tuple[DataFrame, int]:
    """Persist ``df`` in memory and on disk and compute it now; returns it with its row count.

    ``rows_hint``, an upper bound of the row count known beforehand, lets the
    table drop partitions it will not fill before it is computed.
    """
    if rows_hint is not None:
        df = df.coalesce(partitions_for(rows_hint, rows_per_partition, min_partitions))
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    return out, out.count()


# Cached tables keep about this many rows per partition at most. Below it, a
# table of per-node statistics or a routed training table that has mostly
# reached leaves would otherwise keep one (mostly empty) partition per shuffle
# partition, and every later stage would launch a task for each of them.
# Coalescing never raises a partition count, so large tables keep theirs.
ROWS_PER_PARTITION = 500_000


# Tables of feature rows that training explodes into one value per feature keep
# far fewer rows per partition, and never fewer partitions than the cluster has cores.
DATA_ROWS_PER_PARTITION = 20_000


def data_spread(spark: SparkSession) -> dict:
    """Partitioning arguments for ``checkpointed``/``materialised`` on tables of feature rows."""
    return {"rows_per_partition": DATA_ROWS_PER_PARTITION, "min_partitions": spark.sparkContext.defaultParallelism}


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt by columns to as many partitions as the session shuffles to.

    For tables that grow in the step that follows, as feature arrays do when their values are counted. Adaptive
    execution gathers partitions by their size before that step, and a few tasks would then hold what many could;
    it leaves a stated number of partitions as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def cut_data(df: DataFrame) -> DataFrame:
    """``cut_lineage`` for a table of feature rows: keeps the partitions its downstream work needs."""
    return checkpointed(df, **data_spread(df.sparkSession))[0]


def partitions_for(n_rows: int, rows_per_partition: int | None = None, min_partitions: int = 1) -> int:
    per = rows_per_partition or ROWS_PER_PARTITION
    return max(1, int(min_partitions), -(-int(n_rows) // per))
