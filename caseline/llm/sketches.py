"""Fixed-size arrays that every task fills from its own rows and that are then merged.

A sketch answers questions about all rows (how often was this seen, was this seen at all)
with errors on one side only, so it can rule rows out without ever losing one. Its size is a
parameter and does not depend on the data; on more data it rules out less.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]


def bound_batches(spark: SparkSession, megabytes: int = 2) -> None:
    """Limits the size of the batches in which this session hands rows to Python.

    Both sides of the exchange hold a few batches for each running task. A batch of long texts
    would otherwise grow to Spark's own limit of 64 MB.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def merged_sketch(
    df: DataFrame,
    empty: Callable[[], np.ndarray],
    fill: Callable[[np.ndarray, pa.RecordBatch], None],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    mergers: int = 8,
) -> np.ndarray:
    """One array for all rows of ``df``.

    Each task fills one array from its batches; ``mergers`` tasks combine those one after
    another, so that neither they nor the driver hold more than a few arrays at a time.
    """

    def sketch(batches: Batches) -> Batches:
        cells = empty()
        for batch in batches:
            fill(cells, batch)
        yield _packed(cells)

    def merge(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            for part in batch.column(0):
                cells = _unpacked(part.as_py(), empty().dtype)
                total = cells if total is None else combine(total, cells)
        if total is not None:
            yield _packed(total)

    parts = df.mapInArrow(sketch, "cells binary").repartition(mergers).mapInArrow(merge, "cells binary")
    total = empty()
    for row in parts.toLocalIterator():
        total = combine(total, _unpacked(row.cells, total.dtype))
    return total


def _packed(cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([zlib.compress(cells.tobytes(), 1)], pa.binary())], ["cells"])


def _unpacked(cells: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(bytearray(zlib.decompress(cells)), kind)


def saturating_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two arrays of bytes that stops at 255."""
    return np.where(a > 255 - b, np.uint8(255), a + b)


class CountMin:
    """Counts of 64-bit keys that are never too low: the least of ``ROWS`` counters, up to 255."""

    ROWS = 2

    def __init__(self, bits: int):
        self.bits = bits

    def empty(self) -> np.ndarray:
        return np.zeros(self.ROWS << self.bits, np.uint8)

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        part = keys >> np.uint64(64 - self.bits) if row == 0 else keys & np.uint64((1 << self.bits) - 1)
        return part.astype(np.int64) + (row << self.bits)

    def add(self, counts: np.ndarray, keys: np.ndarray) -> None:
        for row in range(self.ROWS):
            cells, n = np.unique(self._cells(keys, row), return_counts=True)
            counts[cells] = np.minimum(255, counts[cells] + n)

    def estimate(self, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.minimum.reduce([counts[self._cells(keys, row)] for row in range(self.ROWS)])
