"""Groups of texts whose sets of word shingles are similar, by Jaccard similarity.

Similar sets share one of their first elements in any fixed order, where "first" is the part
of a set that could be left out with the rest still too small to be similar.  The order puts
shingles that many texts have last, so these hold few texts together.  Texts are compared in
two steps, each by signature trees over blocks of bounded size:

1. Each text with those that have the same leader, the least text of all that share a first
   shingle with it.  This connects nearly all copies.
2. All texts that share a first shingle and are not connected yet.  Together with step 1 this
   leaves out no pair.

Trees over bitmaps alone rule out most texts of a block.  Only the others' texts are sent
there, to be compared exactly.

Equal sets are one node throughout, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm import bloom
from reviewlake.llm.linked import components
from reviewlake.llm.signature_tree import candidates, signature, spanning_links
from reviewlake.llm.sums import summed
from reviewlake.llm.words import mix, shingle_hashes, words_of
from reviewlake.session import cut_lineage, scratch_path

SHINGLE_WORDS = 5
PERCENT = 75
#: Texts in a block; a larger one is compared in pairs of parts.
BLOCK = 1000
_CELLS = 1 << 20


def _sets(texts: pa.Array, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, and the index of each text's first one.

    With ``rank``, a shingle's upper bits tell how common it is, and it sorts by that first.
    """
    shingles, first = shingle_hashes(words_of(texts), SHINGLE_WORDS)
    if rank is not None:
        shingles = (shingles >> np.uint64(6)) | (rank[shingles >> np.uint64(44)].astype(np.uint64) << np.uint64(58))
    for a, b in zip(first[:-1], first[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][first[:-1] < len(new)]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def _ranks(texts: DataFrame) -> np.ndarray:
    """For each of ``_CELLS`` cells of shingles, how common they are in all texts: 0, or the
    power of two by which the cell has more than four times the mean."""

    def tally(batches):
        out = np.zeros(_CELLS, np.int64)
        for batch in batches:
            out += np.bincount((_sets(batch.column(0))[0] >> np.uint64(44)).astype(np.int64), minlength=_CELLS)
        return out

    counts = summed(texts, tally, _CELLS)
    over = counts / (4 * max(1.0, counts.mean()))
    return np.clip(np.ceil(np.log2(np.maximum(over, 1))), 0, 31).astype(np.uint8)


def _nodes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set that depends on its elements alone; 0 for the empty set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _by_block(rows: DataFrame, compare: Callable[[list[tuple]], Iterable[tuple]], names: list[str]) -> DataFrame:
    """What ``compare`` makes of the rows of each block, as columns of longs.

    Each list given to it has the rows of one ``block`` (a long), without that column.
    """

    def each(batches):
        now, held = None, []

        def sent(out):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            out = []
            for block, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if block != now:
                    out += [(now, *x) for x in compare(held)] if len(held) > 1 else []
                    now, held = block, []
                held.append(row)
            if out:
                yield sent(out)
        if len(held) > 1 and (out := [(now, *x) for x in compare(held)]):
            yield sent(out)

    names = ["block", *names]
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(each, ", ".join(f"{n} long" for n in names))


def _feasible(rows: list[list], percent: int) -> Iterable[tuple]:
    """Of rows ``node, label, n, place``, those with a partner that could be similar and has
    another label, if the block's shingle is the first in order that both have.  Then what
    follows it in either set must be enough; a pair with an earlier one meets in that block."""
    _, label, n, place = (np.array(c, np.int64) for c in zip(*rows))
    need = percent * (n[:, None] + n[None, :])
    may = (label[:, None] != label[None, :]) & ((100 + percent) * np.minimum.outer(n, n) >= need)
    after = n - place
    may &= (100 + percent) * np.minimum.outer(after, after) >= need
    for i in np.flatnonzero(may.any(1)):
        yield rows[i][:2]


def _least_reached(nodes: list[int], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node the smallest that it is connected with by pairs of places ``a``, ``b``."""
    least = np.array(nodes, np.int64)
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
    return least


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again; takes less room than a checkpoint."""
    path = scratch_path(df.sparkSession, "similar-texts")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _close(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Of ``members`` (``block``, ``node``, ``label``) those that may be similar to another by their
    bitmaps, with ``root``: the smallest node that such pairs connect it with in the block."""

    def close(rows):
        rows.sort(key=lambda r: r[3])  # by least element: similar sets lie near each other
        bitmaps = [np.frombuffer(r[4], np.uint64) for r in rows]
        labels = np.unique([r[1] for r in rows], return_inverse=True)[1]
        a, b = candidates(bitmaps, np.array([r[2] for r in rows]), labels, percent)
        least = _least_reached([r[0] for r in rows], a, b)
        for i in np.unique(np.concatenate([a, b])):
            yield *rows[i][:2], int(least[i])

    described = members.join(signatures, "node").select("block", "node", "label", "n", "least", "signature")
    return cut_lineage(_by_block(described, close, ["node", "label", "root"]))


def _linked(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the similar texts of each block, each with the smallest node
    it is connected with there: such stars need few rounds to be joined."""

    def compare(rows):
        rows = list({node: (node, label, text) for node, label, text in rows}.values())
        words, first = _sets(pa.array([pa.decompress(t, n, codec="zstd", asbytes=True) for n, t in (_sized(r[2]) for r in rows)], pa.binary()))
        sets = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        pairs = np.array(list(spanning_links(sets, np.array([r[1] for r in rows]), percent)), np.int64).reshape(-1, 2)
        least = _least_reached([r[0] for r in rows], pairs[:, 0], pairs[:, 1])
        for i in np.unique(pairs):
            if least[i] != rows[i][0]:
                yield rows[i][0], int(least[i])

    packed = members.join(texts, "node").select("block", "node", "label", "packed")
    return cut_lineage(_by_block(packed, compare, ["a", "b"]).select("a", "b"))


def _in_blocks(members: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """``members`` of the groups in ``sizes`` (``group``, ``size``) with a ``block`` for each group; of
    a large group, one for each pair of its parts."""
    parts = sizes.select(group, F.ceil(F.col("size") / BLOCK).cast("int").alias("parts"))
    placed = members.join(parts, group).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    return placed.withColumn("block", block).drop("parts", "part", "other")


def _filter_of(spark: SparkSession, ids: DataFrame) -> Broadcast:
    """Bloom filter of the hashes of ``least_id``, to spare most rows whose text another row stands for."""
    hashes = ids.select(F.array(F.xxhash64("least_id")).alias("h"))
    return spark.sparkContext.broadcast(bloom.seen(hashes, bloom.bits_for(ids.count())))


def _sized(packed: bytes) -> tuple[int, bytes]:
    return int.from_bytes(packed[:8], "little"), packed[8:]


def similar_groups(docs: DataFrame, id_col: str, text_col: str, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``.

    Two texts are linked when 100 times the number of their common shingles is at least
    ``percent`` times the number that either has.  ``component_id`` is the smallest id that links
    reach, the row's own included.  A shingle is five words in a row, or all words of a shorter
    text.  Null texts and texts without words have no shingles and no links.  Null ids are not
    taken as the smallest unless there is no other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rank = spark.sparkContext.broadcast(_ranks(texts.select("text")))

    def describe(batches):
        for batch in batches:
            shingles, first = _sets(batch.column(1), rank.value)
            n = np.diff(first)
            least = np.append(shingles, np.uint64(0))[first[:-1]]
            bitmaps = [signature(shingles[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            columns = [batch.column(0), _signed(_nodes(shingles, first)), pa.array(n), _signed(least), pa.array(bitmaps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([texts.schema["id"]]).add("node", T.LongType()).add("n", T.LongType())
    schema = schema.add("least", T.LongType()).add("signature", T.BinaryType())
    described = _stored(texts.mapInArrow(describe, schema))
    rows = described.select("id", "node", "n")
    nodes = cut_lineage(rows.where("n > 0").groupBy("node").agg(F.min("id").alias("least_id"), F.max("n").alias("n")))

    stand = _filter_of(spark, nodes)

    def first_shingles(batches):
        for batch in batches:
            batch = batch.filter(pa.array(bloom.has(stand.value, batch.column(0).to_numpy())))
            shingles, first = _sets(batch.column(1), rank.value)
            n = np.diff(first)
            short = n - (percent * n + 99) // 100 + (n > 0)
            at = np.arange(short.sum()) + np.repeat(first[:-1] - np.cumsum(short) + short, short)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(short)]), pa.int32()), _signed(shingles[at]))
            yield pa.RecordBatch.from_arrays([_signed(_nodes(shingles, first)), pa.array(n), lists], ["node", "n", "shingles"])

    hashed = texts.select(F.xxhash64("id").alias("h"), "text")
    firsts = hashed.mapInArrow(first_shingles, "node long, n long, shingles array<long>")
    total = nodes.agg(F.sum(F.col("n") * (100 - percent) / 100 + 1)).first()[0] or 0
    again = spark.sparkContext.broadcast(bloom.seen(firsts.select("shingles"), bloom.bits_for(total), again=True))

    def shared(batches):
        for batch in batches:
            lists = batch.column(2)
            values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            keep = np.flatnonzero(bloom.has(again.value, values))
            row = np.searchsorted(offsets, keep, side="right") - 1
            node, n = (c.to_numpy()[row] for c in batch.columns[:2])
            columns = [values[keep], node, n.astype(np.int32), (keep - offsets[row]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "n", "place"])

    # Dealt by shingle once, for the three steps that follow.
    entries = firsts.mapInArrow(shared, "shingle long, node long, n int, place int").repartition("shingle").distinct()
    leaders = entries.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    entries = _stored(entries.join(leaders.select("shingle", "leader"), "shingle"))

    # One description for each node: that of the rows with its least id.
    signatures = (
        described.join(nodes.select("node", "least_id"), "node").where("id <=> least_id").select("node", "n", "least", "signature").dropDuplicates(["node"])
    )

    def texts_of(wanted: DataFrame) -> DataFrame:
        """``node``, ``packed``: a text of each wanted node.  A filter of their least ids spares others."""
        held = _filter_of(spark, cut_lineage(wanted.select("node").distinct().join(nodes, "node").select("least_id")))

        def build(batches):
            for batch in batches:
                batch = batch.filter(pa.array(bloom.has(held.value, batch.column(0).to_numpy())))
                texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
                packed = [len(t).to_bytes(8, "little") + pa.compress(t, codec="zstd", asbytes=True) for t in texts]
                yield pa.RecordBatch.from_arrays([_signed(_nodes(*_sets(batch.column(1), rank.value))), pa.array(packed, pa.binary())], ["node", "packed"])

        return hashed.mapInArrow(build, "node long, packed binary")

    # Step 1.  A leader is in each part of its block.
    led = entries.groupBy("node").agg(F.min("leader").alias("leader"))
    parts = led.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    members = led.where("node <> leader").join(parts, "leader").select(
        F.xxhash64("leader", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).alias("block"), "node"
    )
    heads = parts.select("leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).select(
        F.xxhash64("leader", "part").alias("block"), F.col("leader").alias("node")
    )
    members = cut_lineage(members.unionByName(heads).withColumn("label", F.col("node")))
    members = _close(members, signatures, percent)
    links = _linked(members, texts_of(members), percent)

    # Step 2.  Shingles with the same texts are one block; one with many texts is cut in parts,
    # and each pair of parts is compared.
    # Stored, so that Spark knows its size when it plans the join with all entries.
    found = _stored(components(links).select("node", F.col("component").alias("label")))
    labelled = _stored(entries.drop("leader").join(found, "node", "left").withColumn("label", F.coalesce("label", "node")))
    same = [F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"), F.min("node").alias("least"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y")]
    open_ = labelled.groupBy("shingle").agg(*same, F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_ = open_.groupBy("size", "x", "y", "least").agg(F.min("shingle").alias("shingle"))
    members = _in_blocks(labelled, open_, "shingle").select("block", "node", "label", "n", "place")
    members = cut_lineage(_by_block(members, lambda rows: _feasible(rows, percent), ["node", "label"]))
    # The same texts meet in many blocks.  Each is sent once, to all that it may be similar to.
    members = _close(members, signatures, percent)
    meet = components(members, "node", "root").withColumnRenamed("component", "meet")
    members = cut_lineage(members.select("node", "label").distinct().join(meet, "node"))
    sizes = members.groupBy("meet").agg(F.count("*").alias("size"))
    members = _in_blocks(members, sizes, "meet").select("block", "node", "label")
    links = _linked(members, texts_of(members), percent)

    links = links.unionByName(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    groups = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = cut_lineage(groups.select("node", "component").join(least, "component").select("node", "component_id"))
    linked = rows.where("n > 0").join(named, "node")
    alone = rows.where("n = 0").withColumn("component_id", F.col("id"))
    return linked.unionByName(alone, allowMissingColumns=True).select("id", F.col("n").alias("n_shingles"), "component_id")
