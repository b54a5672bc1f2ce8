"""Order-dependent operators: first row per key, per-group top-k, prefix scans.

"First" always means smallest by an explicit order key (usually
``(capture_seq, pos)``); file order and generated ids are never used as order.

Scale notes:

* :func:`first_per_key` is an aggregate (``min_by`` over a struct), so it gets a
  map-side partial aggregation: a key holding a third of all rows costs one
  buffer per map task, not one giant task.
* :func:`top_n_per_group` is ``row_number() <= n``; Spark inserts a partial
  per-group limit before the shuffle (``WindowGroupLimit``), so at most ``n``
  rows per group and map task cross the network.  ``session.tune`` raises the
  threshold for that rewrite to 10,000.
* :func:`running_total` / :func:`running_max_before` split each partition key
  into fixed-width blocks of the order column: block totals are scanned per key
  (a table ``block`` times smaller), and rows are scanned only within their
  block, so no single task ever holds a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row (smallest ``order``) for each value of ``keys``, all columns kept."""
    rest = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(best.alias("_first")).select(*keys, "_first.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence, n: int, rank_col: str | None = None
) -> DataFrame:
    """Rows ranked ``1..n`` within each group by ``order``; ``rank_col`` keeps the rank."""
    w = W.partitionBy(*keys).orderBy(*_cols(order))
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block: int = 4096,
) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same key with ``order`` <= this row's.

    ``order`` must be an integer column, unique within a key.
    """
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    totals = b.groupBy(*keys, "_blk").agg(F.sum(value).alias("_bsum"))
    before = W.partitionBy(*keys).orderBy("_blk").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_blk", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_off")
    )
    within = W.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(W.unboundedPreceding, 0)
    return (
        b.join(offsets, [*keys, "_blk"])
        .withColumn(out, F.col("_off") + F.sum(value).over(within))
        .drop("_blk", "_off")
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_col: Column,
) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same key with a smaller ``order``.

    ``block_col`` must be non-decreasing in ``order`` (e.g. ``order`` divided by a
    fixed width).  NULL for the first row of a key.
    """
    b = df.withColumn("_blk", block_col)
    maxes = b.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    before = W.partitionBy(*keys).orderBy("_blk").rowsBetween(W.unboundedPreceding, -1)
    offsets = maxes.select(*keys, "_blk", F.max("_bmax").over(before).alias("_prev"))
    within = W.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    return (
        b.join(offsets, [*keys, "_blk"])
        .withColumn(out, F.greatest(F.col("_prev"), F.max(value).over(within)))
        .drop("_blk", "_prev")
    )


def global_index(df: DataFrame, order: Sequence, out: str) -> DataFrame:
    """Number rows ``0..n-1`` by a total ``order`` without a single-partition window.

    Rows are range-partitioned and sorted, materialised once (so both passes see
    the same partitions), then each row's index is its partition's offset plus
    its place within the partition.
    """
    from reviewlake.session import cut_lineage

    ordered = cut_lineage(
        df.repartitionByRange(*_cols(order))
        .sortWithinPartitions(*_cols(order))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    prior = W.orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + local).cast("int"))
        .drop("_pid", "_mid", "_off")
    )
