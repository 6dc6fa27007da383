"""The rarest shingles of sets, through which any two similar sets must meet.

Sets that share most of their members also share one of their rarest few, whatever
order "rare" stands for.  Shingles that very many texts have come last in that order, so
texts that merely hold the same common passage don't meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shingles are counted in 2**20 slots by hash, so the counts take 8 MB at any number of texts.
SLOT_BITS = 20

Sets = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def rarest_shingles(texts: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """``bucket, node, size, at``: the shingles of each set that one with ``percent`` similarity must share.

    ``sets`` turns the batches of ``texts`` into nodes and their distinct shingles.  ``at`` is
    the shingle's place in the set, the rarest being 0, and ``size`` the set's size.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for _, shingles in sets(batches):
            np.add.at(total, _slots(shingles), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch({"slot": used, "n": total[used]})

    counts = texts.mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(1 << SLOT_BITS, np.int64)
    common[counts["slot"]] = counts["n"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, shingles in sets(batches):
            size = len(shingles)
            order = np.lexsort((shingles, common[_slots(shingles)]))[: size - (percent * size + 99) // 100 + 1]
            yield pa.record_batch({"node": pa.array([node], pa.int64()), "size": pa.array([size], pa.int64()), "rarest": pa.array([shingles[order].astype(np.int64)], pa.list_(pa.int64()))})

    rarest = texts.mapInArrow(cut, "node long, size long, rarest array<long>")
    return rarest.select("node", "size", F.posexplode("rarest").alias("at", "bucket"))
