"""Dealing documents to shards that all hold the same mixture of sources.

Documents are shuffled and ranked within their source. Ranks as fractions of the
source's size spread each source evenly over one common order. Cut into equal
pieces, that order gives shards with each source's share of rows, and within a shard
the sources alternate just so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table

DRAWS = 1 << 40


def _numbered(rows: DataFrame, within: list[str], spread: Column, order: list[str], groups: int) -> DataFrame:
    """``rows`` with their ``number`` from 0 and the ``total`` of rows, for each value of ``within``.

    ``spread``, from 0 to 1, grows with ``order``. It cuts the rows into ``groups`` parts that
    are numbered on their own and then put in line, so no task ever sorts a whole source.
    """
    parted = rows.withColumn("part", F.floor(spread * groups))
    counts = parted.groupBy(*within, "part").agg(F.count("*").alias("n"))
    line = Window.partitionBy(*within)
    upto = F.sum("n").over(line.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = counts.select(*within, "part", (upto - F.col("n")).alias("start"), F.sum("n").over(line).alias("total"))
    place = F.row_number().over(Window.partitionBy(*within, "part").orderBy(*order))
    numbered = parted.withColumn("place", place).join(starts, [*within, "part"])
    return numbered.withColumn("number", F.col("start") + F.col("place") - 1).drop("part", "place", "start")


def shard_places(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, and the ``shard`` and ``slot`` (both from 0) of every row of ``docs``.

    Shards differ by one row at most, and hold every ``source`` in proportion. ``size`` is the text's bytes and one more.
    The same rows and ``seed`` give the same places. A null source is one source; null texts count as
    empty. Rows that repeat take a place each; an empty table has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        # Never null, so that it can be joined on.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    drawn = F.pmod(F.xxhash64("doc_id", "size", "text_crc32", F.lit(seed)), F.lit(DRAWS))
    rows = stored(rows.withColumn("drawn", drawn), "shard-rows")
    count = rows.count()
    groups = max(1, round(count**0.5))

    order = ["drawn", "doc_id", "size", "text_crc32"]
    ranked = _numbered(rows, ["stratum"], F.col("drawn") / DRAWS, order, groups)
    ranked = ranked.select(*order, "stratum", ((F.col("number") + 0.5) / F.col("total")).alias("fraction"))
    # Equal fractions are the same place in two sources.
    ranked = stored(ranked, "shard-ranks")
    merged = _numbered(ranked, [], F.col("fraction"), ["fraction", "stratum"], groups)
    shard = F.expr(f"number * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    placed = merged.withColumn("shard", shard).withColumn("slot", F.col("number") - first)
    return placed.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0) -> None:
    """Writes the rows of ``docs`` as Parquet under ``path``, one folder ``shard=k`` for each shard, in slot order.

    A ``shard`` column of ``docs`` gives way to the folder's. Rows of one id go together, to the first one's place.
    """
    places = shard_places(docs, shards, seed).groupBy("doc_id").agg(F.min(F.struct("shard", "slot")).alias("place"))
    rows = docs.drop("shard").alias("own").join(places.alias("placed"), F.col("own.doc_id").eqNullSafe(F.col("placed.doc_id")))
    ordered = rows.repartitionByRange("placed.place").sortWithinPartitions("placed.place")
    ordered.select("own.*", F.col("placed.place.shard").alias("shard")).write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards with equal numbers of rows."""
    places = shard_places(read_table(spark, root, "documents"))
    return places.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
