"""How text filters interact: what each one removes, in every order they can be applied.

Each document fails some set of the filters, so a table comes down to one count
for each set. What a combination of filters keeps is the total of the sets that it does
not touch. All combinations are walked in Gray code order, which turns one filter
on or off at a time: every set keeps a counter of active filters that it fails, and
joins or leaves the survivors when that counter leaves or reaches zero. Any order of the filters
passes through such states, so the differences between them are its steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Condition under which a text fails each filter. The last filter, copies of an earlier document, needs all texts.
CONDITIONS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(body, '[A-Z]') > 2 * length(body)",
    "D": "body rlike '[#$%&*|]'",
}
COPIES = "E"
LETTERS = "".join(CONDITIONS) + COPIES
SUBSETS = 1 << len(LETTERS)

COUNTS = ("docs", "good", "toxic")

# Parts whose steps a task holds at once.
BLOCK_PARTS = 256

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, the set of failed filters ``fails`` (a bit each) and ``docs``, ``good`` and ``toxic`` documents with it."""
    words = F.regexp_extract_all("body", F.lit(WORD), F.lit(0))
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("body"))
    failed = [F.expr(condition).cast("int") * (1 << k) for k, condition in enumerate(CONDITIONS.values())]
    marked = texts.withColumn("words", words).select(
        "doc_id", "part", sum(failed).alias("fails"), F.unhex(F.md5("body")).alias("body_key")
    )
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    marked = stored(marked, "filter-failures")

    # Every document counts as a copy, and the first of each text as none, so no group of copies ever meets.
    first = marked.groupBy("body_key").agg(F.min("doc_id").alias("doc_id"))
    originals = marked.join(first, ["body_key", "doc_id"]).select("part", "fails", "good", "toxic")
    originals = originals.unionByName(marked.where("doc_id is null").select("part", "fails", "good", "toxic"))
    fails, copy = F.col("fails"), SUBSETS >> 1

    def counted(rows: DataFrame, failed: Column, sign: int) -> DataFrame:
        labelled = ((sign * F.col(label)).alias(label) for label in ("good", "toxic"))
        return rows.select("part", failed.alias("fails"), F.lit(sign).alias("docs"), *labelled)

    signed = (
        counted(marked, fails + copy, 1)
        .unionByName(counted(originals, fails + copy, -1))
        .unionByName(counted(originals, fails, 1))
    )
    return signed.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in COUNTS)).where("docs > 0")


def walk(cells: np.ndarray) -> np.ndarray:
    """What every subset of filters keeps, from the counts (..., sets of failed filters)."""
    subsets = cells.shape[-1]
    failed_sets = np.arange(subsets)
    kept = np.empty_like(cells)
    kept[..., 0] = survivors = cells.sum(axis=-1)
    counter, active = np.zeros(subsets, dtype=np.int64), 0
    for step in range(1, subsets):
        toggled = step & -step
        touched = failed_sets & toggled > 0
        active ^= toggled
        if active & toggled:
            survivors = survivors - cells[..., touched & (counter == 0)].sum(axis=-1)
            counter[touched] += 1
        else:
            counter[touched] -= 1
            survivors = survivors + cells[..., touched & (counter == 0)].sum(axis=-1)
        kept[..., active] = survivors
    return kept


def subset_states(cells: DataFrame) -> DataFrame:
    """Per ``part``, how many ``docs``, ``good`` and ``toxic`` documents each subset of filters keeps, by its bits."""
    sets = F.collect_list(F.struct("fails", *COUNTS)).alias("sets")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("sets")
            of = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
            fails, *counts = (listed.flatten().field(k).to_numpy() for k in range(1 + len(COUNTS)))
            cells = np.zeros((len(COUNTS), batch.num_rows, SUBSETS), dtype=np.int64)
            for k, count in enumerate(counts):
                cells[k, of, fails] = count
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SUBSETS)
            states = [pa.ListArray.from_arrays(offsets, pa.array(kept.ravel())) for kept in walk(cells)]
            yield pa.RecordBatch.from_arrays([batch.column("part"), *states], names=["part", *COUNTS])

    lists = ", ".join(f"{c} array<long>" for c in COUNTS)
    return cells.groupBy("part").agg(sets).mapInArrow(run, f"part string, {lists}")


def order_steps(states: DataFrame) -> DataFrame:
    """A row per part, order of the filters and step, from what the subsets keep."""
    orders = ["".join(order) for order in permutations(LETTERS)]
    places = np.array([[1 << LETTERS.index(letter) for letter in order] for order in orders])
    after = np.cumsum(places, axis=1).ravel()
    places = places.ravel()
    before, every = after - places, SUBSETS - 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_PARTS):
                batch = whole.slice(start, BLOCK_PARTS)
                docs, good, toxic = (batch.column(c).flatten().to_numpy().reshape(-1, SUBSETS) for c in COUNTS)
                removed = docs[:, before] - docs[:, after]
                shapley = np.zeros_like(removed)
                for place in np.unique(places):
                    shapley[:, places == place] = removed[:, places == place].sum(axis=1, keepdims=True)
                columns = (
                    docs[:, after],
                    removed,
                    docs[:, [0]] - docs[:, places] - removed,
                    docs[:, every - places] - docs[:, [every]],
                    good[:, before] - good[:, after],
                    toxic[:, before] - toxic[:, after],
                    shapley,
                )
                rows = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("part").take(pa.array(np.repeat(np.arange(rows), len(places)))),
                        pa.array(np.tile(np.repeat(orders, len(LETTERS)), rows).tolist()),
                        pa.array(np.tile(np.arange(1, len(LETTERS) + 1, dtype=np.int32), rows * len(orders))),
                        *(pa.array(c.ravel()) for c in columns),
                    ],
                    names=[column.split()[0] for column in STEPS.split(", ")],
                )

    return states.mapInArrow(run, STEPS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from every ``source`` of ``docs`` (``doc_id``, ``source``, ``text``), in every order.

    Filters are the letters of ``CONDITIONS`` and ``COPIES``, a text that a smaller ``doc_id`` has too. Per ``part`` (a
    source; null counts as empty), ``filter_order`` and ``step``: documents ``kept`` after the step and ``removed`` by it, those that fail
    its filter but were removed before (``redundant``), those that fail no other one (``unique_fails``), removed ones with
    label ``quality`` or ``toxic`` 1, and the filter's removed documents summed over all orders (``shapley``).

    Null texts count as empty. Repeated rows count each; of equal ids with equal texts none is a copy of
    the other, and a null id never is a copy. With several labels for an id any 1 counts. Empty tables give no rows.
    """
    return order_steps(subset_states(failures(docs, labels)))


def source_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents and their labels."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
