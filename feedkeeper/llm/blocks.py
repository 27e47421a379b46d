"""Texts of Arrow batches as NumPy arrays, in blocks of bounded size.

Tasks receive Arrow batches of many rows. ``blocks`` cuts them into slices of
a few megabytes of text, so memory stays bounded whatever the row lengths, and
``words`` finds and hashes the words of a whole slice without a Python loop.
A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from feedkeeper import storage

BLOCK_BYTES = 4 << 20

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_GAP = np.zeros(256, dtype=bool)
_GAP[[32, *range(9, 14)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a new folder in the shared work folder, and read back.

    This cuts the lineage: a lost executor costs at most its running tasks. The
    write's shuffle files serve nothing once it has ended, and Spark removes them then.
    """
    spark: SparkSession = frame.sparkSession
    path = storage.new_run_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            filled = np.cumsum(sizes, dtype=np.int64) // limit
            cuts = np.flatnonzero(np.diff(filled)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts (one more entry for the end)."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of SplitMix, element by element."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class PowerTable:
    """Powers of the hash base and of its inverse, kept for the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n >= len(self.up):
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


POWERS = PowerTable()


@dataclass
class Words:
    """Words of a block: byte spans, 64-bit hashes, and each row's first word (plus the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def shingles(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on, over row ends too; the last words have none."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        out = self.hashes[:n].copy()
        for k in range(1, width):
            out = mix(out) + self.hashes[k : k + n]
        return mix(out)


def words(column: pa.Array, lower: bool = False) -> Words:
    """The words of every row; ``lower`` ignores the case of A to Z."""
    data, bounds = utf8(column)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64))
    gap = _GAP[data]
    row_edge = np.zeros(len(data) + 1, dtype=bool)
    row_edge[bounds] = True
    starts = np.flatnonzero(~gap & (np.concatenate(([True], gap[:-1])) | row_edge[:-1]))
    ends = np.flatnonzero(~gap & (np.concatenate((gap[1:], [True])) | row_edge[1:])) + 1
    codes = _BYTE_CODES[_LOWER[data] if lower else data]
    up, down = POWERS.upto(len(data))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(codes * up[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))
