"""Large arrays of counts, added up over all Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SEGMENT = 1 << 14


def _rows(total: np.ndarray, base: int = 0) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(total), _SEGMENT):
        part = total[at : at + _SEGMENT]
        if part.any():
            packed = pa.compress(part.tobytes(), codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_pydict({"segment": pa.array([(base + at) // _SEGMENT], pa.int32()), "counts": [packed]})


def summed(df: DataFrame, tally: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the ``size`` counts (int64, ``size`` a multiple of 16,384) that ``tally`` makes of
    each partition.  Segments are added up by tasks; the driver gets the one sum."""

    def merge(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(pa.decompress(row["counts"], _SEGMENT * 8, codec="zstd"), np.int64)
                held[row["segment"]] = held.get(row["segment"], 0) + part
        for k, part in held.items():
            yield from _rows(part, k * _SEGMENT)

    schema = "segment int, counts binary"
    parts = df.mapInArrow(lambda batches: _rows(tally(batches)), schema).repartition("segment").mapInArrow(merge, schema)
    out = np.zeros(size, np.int64)
    for row in parts.collect():  # one job; toLocalIterator would start one for each partition
        out[row.segment * _SEGMENT : (row.segment + 1) * _SEGMENT] = np.frombuffer(pa.decompress(bytes(row.counts), _SEGMENT * 8, codec="zstd"), np.int64)
    return out
