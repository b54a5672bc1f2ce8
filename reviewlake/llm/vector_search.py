"""Exact search for the vectors with the largest inner products, with ball trees.

All vectors are dealt over shards, each of which fits a task.  A task builds a ball tree over
its shard and then reads the queries sent there, batch after batch, so it holds one shard and
one batch.  The tree is searched by branch and bound: no vector in a ball has a larger inner
product with the query than its centre has, plus the query's length times the ball's radius.

Each query searches its own shard first.  The k-th best score found there goes with it to all
other shards, where it rules out most balls from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import stored

#: Vectors in a shard, about; a task holds one shard.
SHARD = 1 << 16
LEAF = 64
_FOUND = "query_id long, rank int, vec_id long, score long"
_MOST = 2**63 - 1


@dataclass
class _Level:
    """Balls of one depth: ball i holds the points from ``at[i]`` to ``at[i + 1]``."""

    at: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    least: np.ndarray  # smallest id in each ball


class BallTree:
    """Balls over vectors of whole numbers (as float64), halved until they hold fewer than twice ``LEAF``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        depth = max(0, int(np.log2(len(ids) / LEAF)))
        order, self.levels = np.arange(len(ids)), []
        for d in range(depth + 1):
            at = np.arange(2**d + 1) * len(ids) // 2**d
            parts = [order[a:b] for a, b in zip(at[:-1], at[1:])]
            centres = np.stack([points[p].mean(0) for p in parts])
            far = [np.linalg.norm(points[p] - c, axis=1) for p, c in zip(parts, centres)]
            self.levels.append(_Level(at, centres, np.array([f.max() for f in far]), np.array([ids[p].min() for p in parts])))
            if d < depth:
                order = np.concatenate([p[self._halved(points[p], f)] for p, f in zip(parts, far)])
        self.ids, self.points = ids[order], points[order]
        self.largest = np.abs(points).max(initial=0)

    @staticmethod
    def _halved(points: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Order in which the first half lies towards the point that is farthest from the centre."""
        one = points[far.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        return np.argpartition(points @ (one - other), len(points) // 2)

    def best(self, query: np.ndarray, own: int, k: int, score: int | None, vec_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` vectors other than ``own``, best first, equal scores by id.

        With ``score``, only those better than this score, or equal to it with an id below ``vec_id``.
        """
        length = np.linalg.norm(query)
        balls = np.zeros(1, np.int64)
        for level in self.levels:
            bound = level.centres[balls] @ query + length * level.radii[balls]
            bound = np.floor(bound + 1e-9 * (np.abs(bound) + 1))  # scores are whole; no rounding may lower a bound
            if score is not None:
                may = (bound > score) | ((bound == score) & (level.least[balls] < vec_id))
                balls, bound = balls[may], bound[may]
            leaves, balls = balls, (2 * balls[:, None] + [0, 1]).ravel()
        order = np.argsort(-bound, kind="stable")
        leaves, bound, at = leaves[order], bound[order], self.levels[-1].at
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, step = 0, 1
        while done < len(leaves) and (score is None or bound[done] >= score):
            places = np.concatenate([np.arange(at[i], at[i + 1]) for i in leaves[done : done + step]])
            done, step = done + step, 2 * step
            found = self._scores(places, query)
            keep = self.ids[places] != own
            if score is not None:
                keep &= (found > score) | ((found == score) & (self.ids[places] < vec_id))
            ids, scores = np.concatenate([ids, self.ids[places[keep]]]), np.concatenate([scores, found[keep]])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            if len(ids) == k:
                score, vec_id = scores[-1], ids[-1]
        return ids, scores

    def _scores(self, places: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * np.abs(query).sum() < 2**53:  # float64 holds all sums exactly
            return (self.points[places] @ query).astype(np.int64)
        whole = [int(x) for x in query]
        sums = (sum(int(x) * y for x, y in zip(p, whole)) for p in self.points[places])
        return np.array([max(-_MOST, min(_MOST, s)) for s in sums], np.int64)


def _matrix(vectors: pa.ListArray, scale: int, width: int = 0) -> np.ndarray:
    """Rows of whole numbers ``floor(scale * x)``; short vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(scale))
    return out


def _searched(points: DataFrame, queries: DataFrame, k: int, scale: int) -> DataFrame:
    """The best of each shard for the queries that name it; see ``BallTree.best``."""

    def tree_of(held):
        width = max(m.shape[1] for _, m in held)
        return BallTree(np.concatenate([i for i, _ in held]), np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for _, m in held]))

    def each(batches):
        now, held, tree = None, [], None
        for batch in batches:
            shards = batch.column(0).to_numpy()
            is_query = batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(shards) | np.diff(is_query.astype(np.int8))) + 1
            found = []
            for a, b in zip([0, *edges], [*edges, len(shards)]):
                if shards[a] != now:
                    now, held, tree = shards[a], [], None
                part = batch.slice(a, b - a)
                ids, vectors = part.column(2).to_numpy(), part.column(3)
                if not is_query[a]:
                    held.append((ids, _matrix(vectors, scale)))
                    continue
                if tree is None and held:
                    tree, held = tree_of(held), []
                if tree is None:
                    continue
                width = tree.points.shape[1]
                for own, query, score, other in zip(ids, _matrix(vectors, scale, width), part.column(4).to_pylist(), part.column(5).to_pylist()):
                    near, scores = tree.best(query[:width], own, k, score, other)
                    found.append((np.full(len(near), own), np.arange(1, len(near) + 1, dtype=np.int32), near, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "rank", "vec_id", "score"])

    points = points.select("shard", F.lit(False).alias("is_query"), "id", "vector", F.lit(None).cast("long").alias("score"), F.lit(None).cast("long").alias("vec_id"))
    rows = points.unionByName(queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True)
    return rows.repartition("shard").sortWithinPartitions("shard", "is_query").mapInArrow(each, _FOUND)


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``.

    Components count as the whole numbers ``floor(scale * x)``, so that scores are exact; those
    beyond 64 bits count as the largest or smallest such number.  Of equal scores the smaller id
    comes first.  Rows with the query's own id are not among its results.  Rows without an id
    take no part, nor do vectors that are null or hold a null, NaN or infinite component.  Of
    vectors with different lengths, the shorter one counts as ending in zeros.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.where(F.col(id_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    shards = max(spark.sparkContext.defaultParallelism, -(-points.count() // SHARD))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = points.where("asks").select("shard", "id", "vector")
    first = stored(_searched(points, queries, k, scale), "vector-search")
    last = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score", "vec_id").dropDuplicates(["id"])
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    onward = queries.join(last, "id", "left").withColumn("shard", F.explode(others))
    found = first.unionByName(_searched(points, onward, k, scale)).drop("rank")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
