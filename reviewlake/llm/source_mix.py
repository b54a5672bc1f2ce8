"""Documents chosen so that overlapping sources reach target weights.

Documents are summed by the set of sources they belong to.  A min-cost flow sends words from
these sets to the sources' targets, where each further pass over the same words costs more.
The flow of a set then goes to its documents: full passes for all, and one more for those
that come first in a seeded order.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import cut_lineage

#: Slots of the seeded order.  Words are summed by slot, so that no set is sorted as a whole.
SLOTS = 1 << 16


def min_cost_flow(supply: dict, wanted: dict, edges: dict, passes: int) -> dict:
    """Words that each set sends to each source: ``{(set, source): words}``.

    ``supply``: words of each set; ``wanted``: of each source; ``edges``: the sources of each
    set.  Words can be sent ``passes`` times, pass k at cost k, so the flow is spread evenly
    before anything repeats.  Each round sends words along a cheapest path, which may take
    back words sent before (successive shortest paths).
    """
    start, end = ("start",), ("end",)
    room: dict = {}
    cost: dict = {}
    out: dict = {}

    def arc(a, b, words, price):
        room[a, b], room[b, a] = words, 0
        cost[a, b], cost[b, a] = price, -price
        out.setdefault(a, []).append(b)
        out.setdefault(b, []).append(a)

    for s, words in supply.items():
        for k in range(passes):
            arc(start, ("pass", s, k), words, k)
            arc(("pass", s, k), ("set", s), words, 0)
        for source in edges[s]:
            arc(("set", s), ("source", source), passes * words, 0)
    for source, words in wanted.items():
        arc(("source", source), end, words, 0)
    height = dict.fromkeys(out, 0)
    while True:
        far, back, tie = {start: 0}, {}, count()
        heap = [(0, next(tie), start)]
        while heap:
            d, _, a = heapq.heappop(heap)
            if d > far[a]:
                continue
            for b in out[a] if a in out else ():
                if room[a, b] > 0 and (new := d + cost[a, b] + height[a] - height[b]) < far.get(b, float("inf")):
                    far[b], back[b] = new, a
                    heapq.heappush(heap, (new, next(tie), b))
        if end not in far:
            break
        for a, d in far.items():
            height[a] += d
        path, b = [], end
        while b != start:
            path.append((back[b], b))
            b = back[b]
        words = min(room[x] for x in path)
        for a, b in path:
            room[a, b] -= words
            room[b, a] += words
    return {(s, source): words for s in supply for source in edges[s] if (words := room[("source", source), ("set", s)])}


def capped_targets(sizes: dict, weights: dict, total: int, passes: int) -> dict:
    """``total`` shared by weight, none above ``passes`` times its size; the excess is shared anew."""
    targets: dict = {}
    left = dict(weights)
    while left:
        rest, share = total - sum(targets.values()), sum(left.values())
        over = [s for s in left if rest * left[s] / share > passes * sizes[s]]
        if not over:
            return targets | {s: rest * w / share for s, w in left.items()}
        for s in over:
            targets[s] = float(passes * sizes[s])
            del left[s]
    return targets


def mix_sources(docs: DataFrame, id_col: str, sources: str, words: str, weigh, passes: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, in place of columns of these names.

    ``sources``: an array column with the sources of a document, where null is a source too;
    ``words``: an integer column with its size.  ``weigh`` gives the weight of each source
    from their list, in order, null last.  ``taken`` is the number of words that the mix takes
    of a document, up to ``passes`` times its size; one document for each set of sources may
    be taken in part, so that the sums meet the targets.  ``source_size`` and ``target`` are
    those of the document's first source.  The order depends on the seed, id and size alone;
    rows that repeat an id are told apart only by their place.  Documents without sources or words are not
    taken.

    The driver holds one row per set of sources, not per document.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(SLOTS)).cast("int")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"),
        F.coalesce(F.array_sort(F.array_distinct(sources)), F.array().cast(docs.schema[sources].dataType)).alias("set"),
        F.coalesce(F.col(words), F.lit(0)).cast("long").alias("words"),
        slot.alias("slot"),
        F.col(id_col).alias("id"),
    )
    slots = cut_lineage(rows.groupBy("set", "slot").agg(F.sum("words").alias("words")))
    supply = {tuple(r.set): r.words for r in slots.groupBy("set").agg(F.sum("words").alias("words")).collect()}
    edges = {s: list(s) for s in supply}
    sizes: dict = {}
    for s, n in supply.items():
        for source in s:
            sizes[source] = sizes.get(source, 0) + n
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    total = sum(n for s, n in supply.items() if s)
    targets = capped_targets(sizes, dict(zip(ordered, weigh(ordered))), total, passes)
    flow = min_cost_flow(supply, {s: round(t) for s, t in targets.items()}, edges, passes)
    sent = {s: sum(flow.get((s, source), 0) for source in edges[s]) for s in supply}
    plan = spark.createDataFrame(
        [(list(s), sizes[s[0]] if s else 0, targets[s[0]] if s else 0.0, sent[s] // n if n else 0, sent[s] % n if n else 0) for s, n in supply.items()],
        f"`set` {docs.schema[sources].dataType.simpleString()}, source_size long, target double, full long, more long",
    )
    # The slot in which the words beyond the full passes run out; slots before it get one pass more.
    before = F.sum("words").over(_by_slot("set", "slot")) - F.col("words")
    last = (
        slots.withColumn("before", before)
        .join(plan, _same_set(slots["set"], plan["set"]))
        .where((F.col("before") <= F.col("more")) & (F.col("before") + F.col("words") > F.col("more")))
        .select(slots["set"], F.col("slot").alias("last_slot"), (F.col("more") - F.col("before")).alias("rest"))
    )
    plan = plan.join(last, _same_set(plan["set"], last["set"]), "left").select(
        plan["set"].alias("plan_set"), "source_size", "target", "full", "last_slot", "rest"
    )
    placed = rows.join(plan, _same_set(rows["set"], F.col("plan_set")))
    edge = placed.where("slot = last_slot")
    upto = F.sum("words").over(_by_slot("set", "id", "words")) - F.col("words")
    edge = edge.withColumn("more", F.greatest(F.lit(0), F.least("words", F.col("rest") - upto)))
    inner = placed.where("slot <> last_slot OR last_slot IS NULL").withColumn(
        "more", F.when(F.col("slot") < F.col("last_slot"), F.col("words")).otherwise(F.lit(0))
    )
    return inner.unionByName(edge).select(
        *[F.col(f"row.`{c}`") for c in own], "source_size", "target", (F.col("full") * F.col("words") + F.col("more")).alias("taken")
    )


def _same_set(a, b):
    return a.eqNullSafe(b)


def _by_slot(group: str, *order: str):
    return Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
