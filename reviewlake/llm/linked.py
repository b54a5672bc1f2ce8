"""Groups of nodes that links connect.

Up to ``AT_ONCE`` links fit one task, which joins them at once.  Of more links, each task first
joins its own; the stars that are left are joined in rounds over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlake.operators.components import connected_components
from reviewlake.session import stored

#: 16 MB of links, and a few times that while they are joined.
AT_ONCE = 1 << 20


def least_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a[i]``, ``b[i]``, and the smallest node that each is connected with.

    Every pass ties the groups at both ends of each link, so there are few passes for long chains too.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        one, other = least[a], least[b]
        low = np.minimum(one, other)
        np.minimum.at(least, one, low)
        np.minimum.at(least, other, low)
        while (least[least] != least).any():
            least = least[least]
    return nodes, nodes[least]


def _joined(batches):
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in least_linked(*(np.concatenate(c) for c in zip(*parts)))], ["node", "component"])


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``: the smallest node that links between ``a`` and ``b`` (longs) connect it
    with, for every node with a link to another one."""
    schema = "node long, component long"
    stars = stored(links.select(a, b).where(f"{a} <> {b}").mapInArrow(_joined, schema).where("node <> component"), "links")
    if stars.count() > AT_ONCE:
        return connected_components(stars, "node", "component")
    return stars.coalesce(1).mapInArrow(_joined, schema)
