"""Text quality by compression: which labelled text helps more to compress a document?

Two Zstandard dictionaries are built, one from good and one from bad texts. A
document like the good ones compresses better with the first, so the difference
of its two compressed sizes, over its length, tells its quality. A logistic
curve fitted on rows outside the dictionaries turns that into a probability.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import blocks, stored, texts
from feedkeeper.llm.calibration import logistic_curve
from feedkeeper.llm.language import held_out
from feedkeeper.tables import read_table

# Labelled rows a model is fitted on, at most.
SAMPLE_ROWS = 4_000

# A dictionary's size, and that of the parts of texts it is made of.
DICTIONARY_BYTES = 100_000
PART_BYTES = 200

# Texts are compressed in pieces, so that a dictionary helps throughout a long text.
PIECE_BYTES = 2_000


@dataclass
class QualityModel:
    """The two dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(sample: DataFrame, quality: int, sizes: dict[int, int]) -> bytes:
    """Parts from anywhere in the texts whose hashes are in ``sizes`` (with their bytes), as raw dictionary content.

    Every part is as likely as any other; about twice the bytes needed leave the tasks.
    """
    share = 2 * DICTIONARY_BYTES / max(1, sum(sizes.values()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = []
            for text, at in zip(texts(batch), batch.column("at").to_pylist()):
                data = text.encode() if at in sizes else b""
                for k in range(0, len(data), PART_BYTES):
                    draw = hashlib.blake2b(b"%d %d" % (at, k), digest_size=7).digest()
                    if int.from_bytes(draw) < share * 2**56:
                        found.append((draw, data[k : k + PART_BYTES]))
            draws, parts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(draws, pa.binary()), pa.array(parts, pa.binary())], names=["draw", "part"])

    drawn = sample.where(F.col("quality") == quality).mapInArrow(run, "draw binary, part binary").collect()
    return b"".join(part for _, part in sorted((bytes(d), bytes(p)) for d, p in drawn))[:DICTIONARY_BYTES]


class Scorer:
    """Compressors with a model's dictionaries, ready for many texts."""

    def __init__(self, model: QualityModel) -> None:
        self.model = model
        self.good, self.bad = (self._compressor(d) for d in (model.good, model.bad))

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        made = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=3)
        return zstandard.ZstdCompressor(
            dict_data=made, write_checksum=False, write_content_size=False, write_dict_id=False
        )

    def difference(self, data: bytes) -> float:
        """How many bytes, of each byte of text, the good dictionary saves over the bad one."""
        pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        saved = sum(len(self.bad.compress(p)) - len(self.good.compress(p)) for p in pieces)
        return saved / (len(data) + 50)

    def score(self, text: str) -> float:
        z = self.model.slope * self.difference(text.encode("utf-8", "replace")) + self.model.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _known(labels: DataFrame) -> DataFrame:
    known = labels.where("doc_id is not null and quality in (0, 1)")
    return known.select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``quality`` of labelled documents: of either label at most half of ``sample_rows``, the smallest id hashes.

    So a rare label keeps all of its texts. The choice is made on the labels alone, and only the chosen texts ever move.
    Repeated labels and documents of one id count once; null ids, texts and labels don't count.
    """
    known = _known(labels)

    def first(quality: int, rows: int) -> DataFrame:
        return known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    chosen = first(1, sample_rows // 2).unionByName(first(0, -(-sample_rows // 2)))
    own = docs.where("text is not null").select("doc_id", "text")
    return (
        own.join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("text", "quality")
    )


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``sample_rows`` labelled documents are used: every second one for the
    dictionaries, the others for the curve, which is then moved to the labels' true shares. Without
    both labels every text scores the share of label 1 (a half without any rows).
    """
    sample = stored(labelled_sample(docs, labels, sample_rows).withColumn("at", F.xxhash64("text")), "labelled-texts")
    rows = sorted(sample.select("at", "quality", F.octet_length("text").alias("size")).distinct().collect())
    own = {q: [(r["at"], r["size"]) for r in rows if r["quality"] == q] for q in (0, 1)}
    used = {q: dict(own[q][::2]) for q in (0, 1)}
    model = QualityModel(_dictionary(sample, 1, used[1]), _dictionary(sample, 0, used[0]), 0.0, 0.0)
    if own[0] and own[1]:
        rest = _differences(sample, model, used)
    else:
        rest = [(0.0, q) for q in (0, 1) for _ in own[q]]
    if rest:
        x, y = np.array(rest, dtype=float).T
        model.slope, model.offset = logistic_curve(x, y)
        if 0 < y.sum() < len(y):
            shares = {r["quality"]: r["count"] for r in _known(labels).groupBy("quality").count().collect()}
            model.offset += math.log(shares[1] / shares[0]) - math.log(y.sum() / (len(y) - y.sum()))
    return model


def _differences(sample: DataFrame, model: QualityModel, used: dict[int, dict[int, int]]) -> list[tuple[float, int]]:
    """Size difference and label of each whole text that no dictionary was made of."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in blocks(batches):
            rows = zip(texts(batch), batch.column("quality").to_pylist(), batch.column("at").to_pylist())
            found = [(scorer.difference(t.encode()), q) for t, q, at in rows if q in used and at not in used[q]]
            x, y = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), pa.array(y, pa.int32())], names=["x", "y"])

    return sorted(map(tuple, sample.mapInArrow(run, "x double, y int").collect()))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability that each whole text is good; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([scorer.score(t) for t in texts(batch)], pa.float64())],
                names=["doc_id", "score"],
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a quarter of the labels is held out of the fit."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(4, 2)).select("doc_id", "quality")
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
