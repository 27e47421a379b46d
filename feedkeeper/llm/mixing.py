"""Mixing sources to target weights by weighted fair queueing.

Each source gets a target of words. Its documents, in shuffled order, queue up:
a document's virtual finish time is the source's running word count over the
source's target. Merging all queues by finish time interleaves the sources in
proportion to their targets, and the merged queue ends where the budget does.
A source whose target exceeds its size goes round again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from documents' ``source`` and ``size``.

    Sources by code point, null last, weigh ``weights`` in turn and share
    ``share`` of all words. No target exceeds ``MAX_REPEATS`` times its
    source's size: what a full source leaves is shared by weight among the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limit = (MAX_REPEATS * F.col("source_size")).cast("double")
    weighed = sources.withColumn("weight", weight).withColumn("most", limit)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = share * F.sum("source_size").over(Window.partitionBy())
    # The level at which the sources that are not full share what is left is the highest of these.
    level = weighed.withColumn("level", (budget - before) / open_weight)
    level = level.withColumn("level", F.max("level").over(Window.partitionBy()))
    return level.select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


@dataclass
class Mix:
    """Every document's place in its source's queue, and the finish time at which the merged queue ends."""

    queued: DataFrame
    end: float

    def finish(self, repeat: Column) -> Column:
        """Virtual finish time of a document's copy number ``repeat`` (from 0); null where the source has no words."""
        return F.try_divide(repeat * F.col("source_size") + F.col("position"), F.col("target"))

    def repeats(self) -> Column:
        """How often the mix takes a document."""
        return sum(
            F.when((F.col("size") > 0) & (F.col("laps") > k) & (self.finish(F.lit(k)) <= self.end), 1).otherwise(0)
            for k in range(MAX_REPEATS)
        )


def queue(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, seed: int = 0) -> Mix:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``).

    Running counts over a source, or over the merged queue, are summed in two
    levels: about the square root of all rows in each group, and as many groups. So
    neither a hot source nor the whole queue is ever sorted in one task.
    """
    sized = stored(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("shuffled", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 40))),
        "mix-sizes",
    )
    counted = sized.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    groups = max(1, round(counted["rows"] ** 0.5))
    sized = sized.withColumn("part", F.floor(F.col("shuffled") * groups / (1 << 40)))

    targets = stored(source_targets(sized, weights, share), "mix-targets")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    starts = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(
        parts["source"].alias("of_source"), F.col("part").alias("of_part"), "before", "source_size", "target"
    )
    within = Window.partitionBy("source", "part").orderBy("shuffled", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laps = F.coalesce(F.ceil(F.try_divide("target", "source_size")), F.lit(0))
    queued = (
        sized.withColumn("running", running)
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
        .withColumn("position", F.col("before") + F.col("running"))
        .withColumn("laps", F.least(F.lit(MAX_REPEATS), laps))
        .select("doc_id", "source", "size", "source_size", "target", "position", "laps")
    )
    mix = Mix(stored(queued, "mix-queue"), 0.0)
    mix.end = _end(mix, groups, share * counted["words"])
    return mix


def _end(mix: Mix, groups: int, budget: float) -> float:
    """Finish time of the last copy that fits the budget when all queues merge by finish time."""
    copies = (
        mix.queued.where("size > 0 and target > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), (F.col("laps") - 1).cast("int"))))
        .select("size", mix.finish(F.col("repeat")).alias("finish"))
        .withColumn("span", F.floor(F.col("finish") * groups))
    )
    spans = copies.groupBy("span").agg(F.sum("size").alias("words"), F.max("finish").alias("last"))
    upto = F.sum("words").over(Window.orderBy("span"))
    spans = stored(spans.withColumn("upto", upto), "mix-spans")
    whole = spans.where(F.col("upto") <= budget).agg(F.max("span"), F.max("upto"), F.max("last")).first()
    full_span, taken, end = whole[0], whole[1] or 0, whole[2] or 0.0
    broken = spans.where(F.col("upto") > budget).agg(F.min("span")).first()[0]
    if broken is None or (full_span is not None and broken < full_span):
        return end
    rest = copies.where(F.col("span") == broken).groupBy("finish").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("finish"))
    last = rest.withColumn("upto", upto + taken).where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    return max(end, last or 0.0)


def mixed_amounts(docs: DataFrame, **options) -> DataFrame:
    """Per document: its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

    Null and empty texts have size 0 and are never taken. A null source is one
    source. Rows equal in id and size are interchangeable. Same rows, same mix.
    """
    mix = queue(docs, **options)
    return mix.queued.select(
        "doc_id", "size", "source_size", "target", (mix.repeats() * F.col("size")).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows the mix takes, as often as it takes them, in its order.

    All columns stay as they are. Rows go to range partitions of the finish
    time, so reading the written files in turn interleaves the sources. Rows with
    the same id are taken together, as often as the one that comes first.
    """
    mix = queue(docs, **options)
    first = F.min(F.struct(mix.finish(F.lit(0)).alias("finish"), "position", "source_size", "target", mix.repeats().alias("repeats")))
    taken = mix.queued.where("size > 0 and target > 0").groupBy("doc_id").agg(first.alias("first"))
    taken = taken.select("doc_id", "first.*").where("repeats > 0")
    taken = taken.withColumn("repeat", F.explode(F.sequence(F.lit(0), (F.col("repeats") - 1).cast("int"))))
    taken = taken.select(F.col("doc_id").alias("taken_id"), mix.finish(F.col("repeat")).alias("finish"))
    rows = docs.alias("own").join(taken.alias("mix"), F.col("own.doc_id").eqNullSafe(F.col("mix.taken_id")))
    return rows.orderBy("mix.finish", "mix.taken_id").select("own.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixed_amounts(read_table(spark, root, "documents"))
