"""The trie of all conversations: which first turns they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  A conversation is walked once, in order, to
give each of its beginnings a digest; equal digests are one node.  Texts are not shuffled, only
their digests.  Sums over subtrees come from parallel tree contraction.  A node that one
conversation alone reaches has a single path below it, so only shared nodes take part in that.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tree_sums import subtree_sums
from reviewlake.session import stored

_ROOT = bytes(16)
_STEPS = ["conv_id", "node", "parent", "depth", "bytes", "ends"]
#: Ids whose decimal forms are joined in one row before they are hashed.
_IDS_AT_ONCE = 10000


def _walk(batches):
    """One row for each beginning of each conversation, the empty one included.  Rows come ordered
    by conversation and turn; what is held is one batch."""
    last = None
    for batch in batches:
        steps = []
        for conv, digest, size in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or last[0] != conv:
                if last:
                    steps.append((*last, True))
                last = (conv, _ROOT, None, 0, 0)
            if digest is not None:
                steps.append((*last, False))
                last = (conv, blake2b(last[1] + digest, digest_size=16).digest(), last[1], last[3] + 1, size)
        if steps:
            yield _batch(steps)
    if last:
        yield _batch([(*last, True)])


def _batch(steps: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps), types)], _STEPS)


def _digests(batches):
    """SHA-256 of each node's rows, joined by commas; rows come ordered by node and place."""
    now, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != now:
                if now is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = node, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _ends(steps: DataFrame) -> DataFrame:
    """Per node: digest of the ids of the conversations that end there, in ascending order."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    joined = steps.where("ends").groupBy("node", F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("place")).agg(ids.alias("ids"))
    ordered = joined.repartition("node").sortWithinPartitions("node", "place").select("node", "ids")
    return ordered.mapInArrow(_digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken in the order of ``turn``, null
    first; those with equal numbers in an order that depends on their role and text alone.  A
    null role or text is an empty one.  ``conversations`` (``conv_id``) can add some without turns.
    Rows without ``conv_id`` are left out.  Without conversations there are no nodes.

    * ``conv_id``: the smallest of the conversations that begin with the node's turns; with ``depth``, the
      number of turns, it names the node.  ``parent_conv_id``: that of the node one turn shorter.
    * ``n_convs``: conversations that begin so.  ``n_children``: nodes one turn longer.
    * ``n_leaves``: nodes without children among the node and those below it.
    * ``saved_tokens``: UTF-8 bytes of text that storing each shared turn once saves there.
    * ``ends_sha256``: SHA-256 of the ids of conversations without further turns, ascending, with commas.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), "turn", F.substring(F.unhex(said), 1, 16).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("said")), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "said", F.asc_nulls_first("turn"), "digest")
    schema = "conv_id long, node binary, parent binary, depth long, bytes long, ends boolean"
    steps = stored(rows.select("conv_id", "digest", "bytes").mapInArrow(_walk, schema), "trie-steps")

    nodes = steps.groupBy("node", "parent", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "trie-nodes")
    above = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(above, "parent", "left").drop("parent"), "trie-nodes")
    kids = nodes.groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    nodes = nodes.join(kids.where("id IS NOT NULL"), "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("alone"))
    shared = nodes.where("n_convs > 1").select("id", F.col("parent_id").alias("parent"), leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    sums = subtree_sums(shared, ["n_leaves", "saved_tokens"])
    full = nodes.join(sums, "id", "left").join(_ends(steps), "node", "left")
    return full.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
