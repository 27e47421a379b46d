"""Removal of runs of lines that an earlier document, or the same one, already has.

The lines of all documents form one sequence of line ids. Prefix doubling names
the runs of 1, 2, 4, ... lines from each line on, each name made of two of the
round before. Suffixes with a common prefix of enough lines, an interval of the
suffix array, then have the same name; the first of an interval stays and the
others are later copies. Only membership of an interval counts here, not the
intervals' order, so names are hashes and no round has to sort all suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table

# A repeated run of whole lines is removed from this many words on.
MIN_WORDS = 50

WORD = r"[^\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: document, line number, words, and the next such line's number."""
    lines = docs.select(
        F.col("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n"))
    )
    return lines.select(
        "doc_id",
        "doc",
        F.col("pos").alias("line"),
        F.xxhash64("col").alias("id"),
        F.regexp_count("col", F.lit(WORD)).cast("long").alias("words"),
    ).where("words > 0")


def _runs(lines: DataFrame, min_words: int, backward: bool) -> DataFrame:
    """The shortest run of at least ``min_words`` words from each line on (``backward``: up to each line).

    Rows: ``doc_id``, ``doc``, ``start`` and ``end`` (line numbers, end exclusive,
    blank lines after the run included) and the run's ``name``.
    """
    place = F.col("line") if not backward else -F.col("line")
    order = Window.partitionBy("doc").orderBy(place)
    before = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")
    named = lines.withColumn("before", before).withColumn("nth", F.row_number().over(order))
    levels = max(1, min_words).bit_length()
    named = named.withColumn("run0", F.col("id"))
    for k in range(1, levels):
        half = F.col(f"run{k - 1}")
        named = named.withColumn(f"run{k}", F.xxhash64(half, F.lead(half, 1 << (k - 1)).over(order)))
    # A run of n lines is named by the first and the last 2**k of them, with 2**k <= n < 2**(k+1).
    ending = [F.lag(f"run{k}", (1 << k) - 1).over(order).alias(f"run{k}") for k in range(levels)]
    named = named.withColumn("ending", F.struct("nth", "line", "next_line", "before", "words", *ending))
    reach = Window.partitionBy("doc").orderBy("before").rangeBetween(Window.currentRow, min_words - 1)
    named = named.withColumn("to", F.last("ending").over(reach))
    count = F.col("to.nth") - F.col("nth") + 1
    name: Column = F.lit(None)
    for k in range(levels):
        name = F.when(count >= 1 << k, F.xxhash64(count, f"run{k}", f"to.run{k}")).otherwise(name)
    first, last = ("line", "to.next_line") if not backward else ("to.line", "next_line")
    return named.where(F.col("to.before") + F.col("to.words") - F.col("before") >= min_words).select(
        "doc_id", "doc", F.col(first).alias("start"), F.col(last).alias("end"), name.alias("name")
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of runs of lines: ``doc`` (hash of id and text), ``start`` and ``end`` line.

    Runs are the shortest ones of ``min_words`` words; a longer repeated run is
    the union of those in it. Documents count in the order of their id. A run
    that overlaps its first occurrence is no later copy.
    """
    order = Window.partitionBy("doc").orderBy("line")
    following = F.coalesce(F.lead("line").over(order), F.col("line") + 1)
    # Rows that repeat a document would double each of its lines; one of each stays.
    lines = _lines(docs).withColumn("previous", F.lag("line").over(order))
    lines = lines.where("previous is null or previous != line").drop("previous").withColumn("next_line", following)
    # Both directions name a run by its own lines' order, so the two are told apart by their names alone.
    runs = stored(
        _runs(lines, min_words, False).unionByName(_runs(lines, min_words, True)), "line-runs"
    )
    place = F.struct("doc_id", "doc", "start", "end")
    first = (
        runs.groupBy("name")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first.doc != last.doc or first.start != last.start")
        .select("name", "first")
    )
    again = (F.col("doc") != F.col("first.doc")) | (F.col("start") >= F.col("first.end"))
    return runs.join(stored(first, "line-intervals"), "name").where(again).select("doc", "start", "end")


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines taken out of ``text``.

    All other columns and texts without such copies stay as they are; a text that
    only consists of copies becomes empty. Null and empty texts stay. Rows
    equal in id and text share one fate, as they are one document.
    """
    cuts = (
        repeated_runs(docs, min_words)
        .distinct()
        .groupBy(F.col("doc").alias("cut_doc"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    )
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"))
    rows = rows.withColumn("doc", F.xxhash64("own.doc_id", "own.text")).join(cuts, F.col("doc") == F.col("cut_doc"), "left")
    lines = F.split("own.text", "\n")
    kept = F.aggregate(
        F.col("cuts"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,n:int>>").alias("parts")),
        lambda state, cut: F.struct(
            F.greatest(state["at"], cut["end"]).alias("at"),
            F.when(
                cut["start"] > state["at"],
                F.array_append(
                    state["parts"],
                    F.struct((state["at"] + 1).alias("start"), (cut["start"] - state["at"]).alias("n")),
                ),
            ).otherwise(state["parts"]).alias("parts"),
        ),
    )
    # The line array is read twice below, which keeps Spark from splitting the text again for every part.
    cut = rows.withColumn("lines", F.when(F.col("cuts").isNotNull(), lines)).withColumn("kept", kept)
    parts = F.transform("kept.parts", lambda p: F.slice("lines", p["start"], p["n"]))
    tail = F.slice("lines", F.col("kept.at") + 1, F.greatest(F.size("lines") - F.col("kept.at"), F.lit(0)))
    text = F.array_join(F.concat(F.flatten(parts), tail), "\n")
    return cut.select(
        *(
            F.when(F.col("cuts").isNull(), F.col("own.text")).otherwise(text).alias("text")
            if c == "text"
            else F.col(f"own.`{c}`").alias(c)
            for c in docs.columns
        )
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's id and text without the passages that an earlier document already has."""
    return remove_repeated_runs(read_table(spark, root, "documents").select("doc_id", "text"))
