"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import blocks, texts
from feedkeeper.tables import read_table

SLOTS = 1 << 15
SIZES = (2, 3)
UNKNOWN = "und"

# Neighbouring n-grams overlap, so their evidence counts as this many times too much.
OVERLAP = 4.0

# Labelled rows of each language a model is fitted on, about; more add nothing to n-gram rates.
SAMPLE_ROWS = 20_000
DRAWS = 1 << 40


@dataclass
class LanguageModel:
    """Languages, and the log-probability of each n-gram slot in each of them."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def _grams(rows: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Slots of the n-grams that start at each character, which characters are gaps between rows, row starts."""
    rows = [" " + t.lower() for t in rows]
    gap = "\0" * (max(SIZES) - 1)
    points = np.frombuffer((gap.join(rows) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    ends = np.cumsum(lengths + len(gap))
    starts = ends - lengths - len(gap)
    between = np.zeros(len(points), dtype=bool)
    for k in range(1, len(gap) + 1):
        between[ends - k] = True
    slots, code = [], points * np.uint32(0x9E3779B1)
    for size in range(2, max(SIZES) + 1):
        ahead = np.zeros_like(points)
        ahead[: 1 - size] = points[size - 1 :]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) + ahead * np.uint32(0xC2B2AE35)
        if size in SIZES:
            slots.append(((code ^ (code >> np.uint32(16))) % np.uint32(SLOTS)).astype(np.int32))
    return slots, between, starts


def _counted(languages: list[str]) -> Callable:
    code = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * SLOTS, dtype=np.int64)
        for batch in blocks(batches):
            slots, between, starts = _grams(texts(batch))
            own = np.repeat(
                np.array([code[x] for x in batch.column("lang").to_pylist()], dtype=np.int64),
                np.diff(np.append(starts, len(between))),
            )
            for found in slots:
                total += np.bincount((own * SLOTS + found)[~between], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    return count


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Languages of over ``sample_rows`` rows are thinned to about that many by a hash
    of id and text; all rows of smaller ones count. Only the languages and one count
    per language and slot reach the driver.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((SLOTS, 0), dtype=np.float32))
    languages, total = sorted(sizes), sum(sizes.values())
    large = {x: DRAWS * sample_rows // n for x, n in sizes.items() if n > sample_rows}
    if large:
        share = F.create_map(*(F.lit(v) for item in large.items() for v in item))[F.col("lang")]
        rows = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS)) < F.coalesce(share, F.lit(DRAWS)))
    cells = (
        rows.select("text", "lang")
        .mapInArrow(_counted(languages), "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(languages) * SLOTS)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    counts = counts.reshape(len(languages), SLOTS) + 0.5
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T / OVERLAP
    prior = np.log(np.array([sizes[x] for x in languages]) / total)
    return LanguageModel(languages, prior, np.ascontiguousarray(weights, dtype=np.float32))


def predict(model: LanguageModel, rows: list[str]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability; ``und`` (0) for texts without a letter."""
    lettered = np.array([any(map(str.isalpha, t)) for t in rows], dtype=bool)
    if not model.languages or not lettered.any():
        return [UNKNOWN] * len(rows), np.zeros(len(rows))
    slots, between, starts = _grams(rows)
    scores = np.tile(model.prior, (len(rows), 1))
    for found in slots:
        evidence = model.weights[found]
        evidence[between] = 0
        scores += np.add.reduceat(evidence, starts, axis=0, dtype=np.float64)
    best = scores.argmax(axis=1)
    chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist())]
    return names, np.where(lettered, chance, 0.0)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, by its whole text alone.

    The model is broadcast: its size is the number of languages times ``SLOTS``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=1 << 20):
            names, scores = predict(shared.value, texts(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.3) -> DataFrame:
    """The rows, unchanged, whose text is in a known language with at least ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=1 << 20):
            names, scores = predict(shared.value, texts(batch))
            yield batch.filter(pa.array([n != UNKNOWN and s >= min_score for n, s in zip(names, scores)]))

    return docs.mapInArrow(run, docs.schema)


def held_out(folds: int, fold: int) -> Column:
    """Whether a row is kept from learning: one fold in ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of the fit."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.where(~held_out(5, 0)))
    return identify(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
