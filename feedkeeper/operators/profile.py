"""Key-skew profiles: exact top-k shares and approximate heavy hitters.

The exact profile is a grouped count followed by a distributed top-k (each
task keeps its best k rows before the final merge).

The approximate profile is a Misra-Gries summary: each task keeps at most
``capacity`` counters while it streams its Arrow batches, and the task
summaries are summed with one small shuffle. Every estimate undercounts by at
most ``N / (capacity + 1)`` (mergeable summaries, Agarwal et al. 2012), so
task memory is fixed however many keys the data holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k_shares(frame: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null keys with their row count and share of all rows.

    Null keys count in the total but are not ranked. Ties rank by key ascending.
    The total is a row count, which Parquet answers from file footers.
    """
    total = frame.count()
    order = [F.col("row_count").desc(), F.col(key).asc()]
    counts = frame.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(key),
        "row_count",
        (F.col("row_count") / F.lit(max(total, 1))).cast("double").alias("share"),
    )


SUMMARY_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(capacity: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _prune(summary, capacity)
        yield pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64")})

    return run


def heavy_hitters(frame: DataFrame, key: str, capacity: int = 2000) -> DataFrame:
    """Misra-Gries estimates of the most frequent non-null keys.

    Each task's summary undercounts a key by at most its own rows / (capacity + 1),
    so the sum of the task summaries undercounts by at most N / (capacity + 1)
    and never overcounts. The merge is a grouped sum over at most ``capacity``
    rows per task, partially aggregated before its shuffle.
    """
    partial = frame.select(F.col(key).cast("string").alias(key)).mapInPandas(_summarise(capacity, key), SUMMARY_SCHEMA)
    return partial.groupBy("item").agg(F.sum("count").alias("estimated_rows"))


def heavy_hitter_shares(frame: DataFrame, key: str, min_share: float = 0.015, capacity: int = 2000) -> DataFrame:
    """Keys whose estimated share of all rows is at least ``min_share``.

    With ``capacity`` 2000 the estimate is within 0.05% of N, so keys with a true
    share of 2% or more are reported and keys below 1% never are.
    """
    n = frame.count()
    hits = heavy_hitters(frame, key, capacity)
    return hits.select(
        F.col("item").alias(key),
        F.col("estimated_rows").cast("double").alias("estimated_rows"),
        (F.col("estimated_rows") / F.lit(max(n, 1))).cast("double").alias("share"),
    ).filter(F.col("share") >= F.lit(min_share))
