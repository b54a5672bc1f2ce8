"""Session settings the jobs rely on, and helpers for shared scratch space.

Every job calls :func:`tune` first.  It only sets SQL options that are safe to
change at run time: UTC as the session zone (all dates in the result tables are
UTC dates), adaptive execution with skew-join splitting, and a per-group limit
threshold high enough that the 5,000-row per-company caps get a map-side partial
limit before the shuffle.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Texts and pages take many times more memory than in a shuffle, and long to work on.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Per-group caps up to this size are pushed below the shuffle as partial limits.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    # Payload rows are large (whole pages); keep Arrow batches to Python small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _python_path_for_workers(spark)
    return spark


def _python_path_for_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Clusters normally install the package on every node; this covers a
    package used from a source checkout on a shared path.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        env["PYTHONPATH"] = os.pathsep.join([home, *paths])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep streaming checkpoints or save models put their
    files below it.  The folder must be visible to every executor, so a missing
    setting is an error rather than a silent fall-back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/reviewlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again.

    Like a checkpoint this cuts lineage, but it takes less room, columns can be read apart, and
    Spark knows the table's size when it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt over all cores by ``key``, before work that is heavy for the size of its rows:
    pages compress so well that one task would get very many of them from a file."""
    return df.repartition(3 * df.sparkSession.sparkContext.defaultParallelism, key)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unhinted, so the planner (and adaptive
    execution, from run-time sizes) picks a shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(df: DataFrame, max_rows: int) -> dict | None:
    """First column -> second column of a small table, for Python functions; rows without either are
    left out.  None if the table has more than ``max_rows`` rows or a key twice: then join it."""
    rows = df.dropna().limit(max_rows + 1).collect()
    found = {r[0]: r[1] for r in rows}
    return found if len(found) == len(rows) <= max_rows else None
