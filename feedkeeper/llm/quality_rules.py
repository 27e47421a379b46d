"""Text quality rules whose verdict also weighs the host a document comes from.

Every document is measured by simple rules. Failures are then summed by host,
each host's failure rate is shrunk toward all hosts' by a beta prior fitted to
them, and the host's odds are joined back: signs of bad text in a document
count for more on a host that mostly serves bad text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import blocks, stored, texts, words
from feedkeeper.tables import read_table

SYMBOLS = "#*$%&|<>"
GAPS = " \t\n\v\f\r"
WINDOW = 5

# A document's own sign of bad text, or the lack of one, moves its host's odds by this factor.
EVIDENCE = 20.0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _words_in_repeats(windows: np.ndarray) -> int:
    """Words covered by windows found more than once; ``windows`` are the hashes of one text's windows."""
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if counts.max(initial=0) < 2:
        return 0
    cover = np.zeros(len(windows) + WINDOW, dtype=np.int64)
    at = np.flatnonzero(counts[inverse] > 1)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        found = words(batch.column("text"))
        windows, rows = found.shingles(WINDOW), texts(batch)
        counts = np.diff(found.first)
        repeats = [
            _words_in_repeats(windows[first : first + n - WINDOW + 1]) if n > WINDOW else 0
            for first, n in zip(found.first.tolist(), counts.tolist())
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("host"),
                pa.array(counts, pa.int64()),
                pa.array([len(t) - sum(map(t.count, GAPS)) for t in rows], pa.int64()),
                pa.array([sum(map(t.count, SYMBOLS)) for t in rows], pa.int64()),
                pa.array([_repeated_lines(t) for t in rows], pa.int64()),
                pa.array(repeats, pa.int64()),
            ],
            names=["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        )


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the measures of each whole text; a null text has no words."""
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_measured, f"doc_id {kind}, host string, {MEASURES}")


def host_rates(judged: DataFrame) -> DataFrame:
    """``host``, documents, failures and the shrunk failure rate of each host.

    ``judged`` has ``host`` and the boolean ``failed``. The prior is a beta
    distribution with the mean and variance of the hosts' own rates (their
    sampling noise taken off), so a host with few documents stays near the
    mean and one with many keeps its own rate. Null is a host of its own.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("documents")).alias("noise"),
    ).select(
        F.least(F.greatest("mean", F.lit(1e-3)), F.lit(1 - 1e-3)).alias("mean"), "spread", "noise"
    )
    # One row: mean(1 - mean) / (between-host variance) - 1 is the prior's weight in documents.
    within = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - within * F.col("noise"), within / 1000)
    weight = F.least(F.greatest(within / between - 1, F.lit(1.0)), F.lit(1000.0))
    fitted = prior.select("mean", weight.alias("weight")).first()
    mean, strength = (fitted["mean"], fitted["weight"]) if fitted and fitted["mean"] is not None else (0.5, 1.0)
    return hosts.withColumn(
        "failure_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    )


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures, ``base_failed`` and ``kept`` of every document.

    ``base_failed``: under 10 words, or over 20% of words in repeated windows.
    Others are kept by the odds of their host's failure rate, raised by
    ``EVIDENCE`` when the text itself is full of symbols or repeated lines and
    lowered by it when not: a clean text goes only if nearly all of its host fails.
    Empty tables give no rows; repeated rows are judged alike.
    """
    short = F.col("n_words") < 10
    repetitive = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    suspect = (10 * F.col("n_symbols") > F.col("word_chars")) | (5 * F.col("n_dup_lines") > F.col("n_words"))
    measured = stored(
        measure(docs, host)
        .withColumn("base_failed", short | repetitive)
        .withColumn("suspect", suspect)
        .withColumn("failed", F.col("base_failed") | F.col("suspect")),
        "quality-rules",
    )
    rates = host_rates(measured).select(F.col("host").alias("rated"), "failure_rate")
    odds = F.log(F.col("failure_rate") / (1 - F.col("failure_rate")))
    evidence = F.when(F.col("suspect"), math.log(EVIDENCE)).otherwise(-math.log(EVIDENCE))
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (odds + evidence <= 0)).alias("kept"),
        "failure_rate",
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdicts of all documents, each source a host."""
    return judge(read_table(spark, root, "documents"))
