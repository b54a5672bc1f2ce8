"""Connected components of an undirected graph given as an edge table.

Every node points to a node with a smaller or equal id.  In each round it takes the smallest
of what its own and its neighbours' targets point to, and offers the same to its present
target.  Targets of targets make long chains shrink by half or more in a round, so the number
of rounds grows with the logarithm of a chain's length, and rounds go on until nothing
changes.  A round is two joins and two ``min`` aggregates; hub nodes are split by adaptive
skew-join handling.  Targets are checkpointed in the shared folder each round, so a lost
executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """``node, component`` for every node that has at least one edge to another node.

    The component id is the smallest node id in it.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u <> v")
    e = cut_lineage(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    to = cut_lineage(e.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("target")))
    while True:
        far = to.join(to.select(F.col("node").alias("target"), F.col("target").alias("beyond")), "target")
        near = e.join(far.select(F.col("node").alias("v"), "beyond"), "v").groupBy(F.col("u").alias("node")).agg(F.min("beyond").alias("offer"))
        both = far.join(near, "node").withColumn("offer", F.least("offer", "beyond"))
        offers = both.select(
            F.explode(
                F.array(
                    F.struct("node", "offer", F.col("target").alias("old")),
                    F.struct(F.col("target").alias("node"), "offer", F.lit(None).alias("old")),
                )
            ).alias("x")
        ).select("x.*")
        new = cut_lineage(offers.groupBy("node").agg(F.least(F.min("offer"), F.min("old")).alias("target"), F.min("old").alias("old")))
        to = new.select("node", "target")
        if new.where("target <> old").isEmpty():
            return to.withColumnRenamed("target", "component")
