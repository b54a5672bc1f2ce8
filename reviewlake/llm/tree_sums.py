"""Sums over every subtree of large trees, by parallel tree contraction.

Each round has two steps, and each step is one join.  Rake: all leaves give their sums to their
parents and go.  Compress: of nodes with a single child, many that are not next to each other go
at once; the child is tied to the grandparent.  So a tree of any shape, a long chain too, is
down to its roots after a number of rounds that grows with the logarithm of its size.

Then the nodes come back in reverse order.  A leaf's sum was complete when it went.  A node that
went from the middle of a chain adds the sum of the child it had then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import stored


def _told(rest: DataFrame, news: DataFrame, values: list[str]) -> DataFrame:
    """``rest`` after what ``news`` says to each ``id``: amounts to add to the values, children
    ``lost``, ids to change in the mark ``only``, and a new parent ``up``."""
    news = news.groupBy("id").agg(*(F.sum(v).alias(f"{v}_more") for v in values), F.sum("lost").alias("lost"), F.expr("bit_xor(flip)").alias("flip"), F.max("up").alias("up"))
    both = rest.join(news, "id", "left")
    return both.select(
        "id",
        F.coalesce("up", "parent").alias("parent"),
        *((F.col(v) + F.coalesce(f"{v}_more", F.lit(0))).alias(v) for v in values),
        (F.col("kids") - F.coalesce("lost", F.lit(0))).alias("kids"),
        F.col("only").bitwiseXOR(F.coalesce("flip", F.lit(0))).alias("only"),
    )


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sum of each of ``values`` over the node and all that are below it.

    ``nodes`` has a row for each node: ``id`` and ``parent`` (longs; a root's parent is null) and the
    values (longs, never null).  Ids are unique, and every parent is a node.
    """
    # ``only`` is the XOR of the ids of a node's children: with one child left, that child's id.
    kids = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"), F.expr("bit_xor(id)").alias("only"))
    rest = nodes.join(kids, "id", "left").select("id", "parent", *values, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kids", "only")))
    rest, gone, salt = stored(rest, "tree"), [], 0
    while not rest.where("parent IS NOT NULL").isEmpty():
        leaf = F.col("parent").isNotNull() & (F.col("kids") == 0)
        leaves = rest.where(leaf)
        news = leaves.select(F.col("parent").alias("id"), *values, F.lit(1).alias("lost"), F.col("id").alias("flip"), F.lit(None).cast("long").alias("up"))
        rest = stored(_told(rest.where(~leaf), news, values), "tree")
        gone.append((leaves, False))

        order = lambda c: F.xxhash64(F.lit(salt), c)
        single = F.col("parent").isNotNull() & (F.col("kids") == 1) & (order("id") < order("parent")) & (order("id") < order("only"))
        middle = rest.where(single)
        to_parent = middle.select(
            F.col("parent").alias("id"), *values, F.lit(0).alias("lost"), F.col("id").bitwiseXOR(F.col("only")).alias("flip"), F.lit(None).cast("long").alias("up")
        )
        to_child = middle.select(F.col("only").alias("id"), *(F.lit(0).alias(v) for v in values), F.lit(0).alias("lost"), F.lit(0).alias("flip"), F.col("parent").alias("up"))
        rest = stored(_told(rest.where(~single), to_parent.unionByName(to_child), values), "tree")
        gone.append((middle, True))
        salt += 1
    back = [rest.select("id", *values)]
    for nodes_then, was_middle in reversed(gone):
        if was_middle:
            below = reduce(DataFrame.unionByName, back).select(F.col("id").alias("only"), *(F.col(v).alias(f"{v}_below") for v in values))
            nodes_then = stored(nodes_then.join(below, "only").select("id", *((F.col(v) + F.col(f"{v}_below")).alias(v) for v in values)), "tree")
        back.append(nodes_then.select("id", *values))
    return reduce(DataFrame.unionByName, back)
