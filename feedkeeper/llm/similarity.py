"""Documents whose sets of word shingles are alike, by T-occurrence search.

Two sets that are similar enough share at least T shingles. Seen from one of
them, the query, the other occurs in T of the inverted lists of the query's
shingles. DivideSkip sets the L longest lists apart: a match must occur in T - L
of the short ones. Those are merged, and only what is found often enough there is
looked up, by binary search, in the long ones.

Shingles are numbered by how frequent they are, so a set's first shingles have
the short lists. Spark joins sets on them, which finds every pair that can match,
and tasks run DivideSkip on each query and its block of candidates. Sets with
the same shingles count once, and sets that are already linked through a third one
are never compared, so a large group of copies costs no more than its size.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import Words, blocks, mix, stored, words
from feedkeeper.llm.graph import components
from feedkeeper.tables import read_table

# Counters that order shingles by frequency: one for so many bytes of text, and 2 to this power at most.
BYTES_PER_SLOT = 128
MOST_SLOT_BITS = 24

# Counters that travel together.
PAGE = 4096


def _shingled(column: pa.Array, width: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words of each row, hashes from each word on, and each row's first and last such hash.

    A row of fewer words than ``width`` has one hash, of all its words.
    """
    found = words(column, lower=True)
    hashes = np.zeros(len(found.hashes), dtype=np.uint64)
    whole = found.shingles(width)
    hashes[: len(whole)] = whole
    counts = np.diff(found.first)
    for row in np.flatnonzero((counts > 0) & (counts < width)).tolist():
        first, n = int(found.first[row]), int(counts[row])
        value = np.array([n], dtype=np.uint64)
        for k in range(n):
            value = mix(value) + found.hashes[first + k]
        hashes[first] = mix(value)[0]
    last = found.first[:-1] + np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return found, hashes, found.first[:-1], last


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the shingles of each slot are in all texts, as an eighth of a power of two.

    There are slots in proportion to the text, so that a frequent shingle stands out
    from those it shares its slot with, up to a bound that keeps the result small enough to send to
    every task.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 << min(MOST_SLOT_BITS, max(16, (size // BYTES_PER_SLOT).bit_length()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, dtype=np.uint32)
        for batch in blocks(batches):
            _, hashes, first, last = _shingled(batch.column("text"), width)
            inside = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(inside, first, 1)
            np.add.at(inside, last, -1)
            own = hashes[np.cumsum(inside[:-1]) > 0]
            np.add.at(total, own & np.uint64(slots - 1), np.uint32(1))
        pages = total.reshape(-1, PAGE)
        used = np.flatnonzero(pages.any(axis=1))
        packed = [zstandard.compress(pages[k].tobytes(), 1) for k in used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], names=["page", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums each page's counts, which come one after another."""

        def scaled(page: int, total: np.ndarray) -> pa.RecordBatch:
            levels = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
            return pa.RecordBatch.from_arrays([pa.array([page]), pa.array([levels.tobytes()], pa.binary())], names=["page", "levels"])

        page, total = None, np.zeros(PAGE)
        for batch in batches:
            for k, counts in zip(batch.column("page").to_pylist(), batch.column("counts").to_pylist()):
                if k != page:
                    if page is not None:
                        yield scaled(page, total)
                    page, total = k, np.zeros(PAGE)
                total += np.frombuffer(zstandard.decompress(counts), dtype=np.uint32)
        if page is not None:
            yield scaled(page, total)

    counted = docs.select("text").mapInArrow(count, "page long, counts binary")
    summed = counted.repartition("page").sortWithinPartitions("page").mapInArrow(add, "page long, levels binary").collect()
    levels = np.zeros((slots // PAGE, PAGE), dtype=np.uint8)
    for row in summed:
        levels[row["page"]] = np.frombuffer(row["levels"], dtype=np.uint8)
    return levels.ravel()


class Shingler:
    """Turns texts into sorted sets of numbered shingles, the rarest first."""

    def __init__(self, width: int, levels: np.ndarray) -> None:
        self.width, self.levels = width, levels

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        _, hashes, first, last = _shingled(column, self.width)
        levels = self.levels[hashes & np.uint64(len(self.levels) - 1)].astype(np.uint64)
        numbers = (levels << np.uint64(56)) | (hashes >> np.uint64(8))
        for a, b in zip(first.tolist(), last.tolist()):
            yield np.unique(numbers[a:b])


def required(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any set at least ``percent`` % similar to it."""
    return -(-percent * n // 100)


def divide_skip(query: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Numbers of the ``sets`` whose Jaccard similarity with ``query`` is at least ``percent`` %.

    All are sorted with the rarest shingles first.
    """
    # 100 * both >= percent * (n + m - both)
    needed = [-(-percent * (len(query) + len(s)) // (100 + percent)) for s in sets]
    least = min(needed)
    if least > len(query):
        return []
    apart = min(least - 1, int(least / (1 + 0.05 * math.log2(1 + len(sets)))))
    short, long = query[: len(query) - apart], query[len(query) - apart :]
    heads = [s[: np.searchsorted(s, short[-1], side="right")] for s in sets]
    owner = np.repeat(np.arange(len(sets)), [len(h) for h in heads])
    entries = np.concatenate(heads)
    at = np.minimum(np.searchsorted(short, entries), len(short) - 1)
    hit = short[at] == entries
    order = np.argsort(at[hit], kind="stable")
    listed = at[hit][order]
    lists = np.split(owner[hit][order], np.flatnonzero(np.diff(listed)) + 1)
    occurs = Counter(heapq.merge(*(x.tolist() for x in lists)))
    found = []
    for k, n in occurs.items():
        if n >= needed[k] - apart:
            if len(long):
                place = np.minimum(np.searchsorted(sets[k], long), len(sets[k]) - 1)
                n += int((sets[k][place] == long).sum())
            if n >= needed[k]:
                found.append(k)
    return found


def _linked(shingler: Broadcast, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "b_text"):
            a = batch.column("a").to_numpy()
            order = np.argsort(a, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(a[order])) + 1)
            queries = shingler.value.sets(batch.column("a_text").take(pa.array([rows[0] for rows in groups])))
            sets = list(shingler.value.sets(batch.column("b_text")))
            keep = [
                int(rows[k])
                for query, rows in zip(queries, groups)
                for k in divide_skip(query, [sets[r] for r in rows], percent)
            ]
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return run


class _Search:
    """The distinct shingle sets of a table and the search for links between them."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        self.docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
        self.percent = percent
        shingler = docs.sparkSession.sparkContext.broadcast(Shingler(width, _frequencies(docs, width)))
        self._shingler = shingler

        def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                sizes, keys, heads = [], [], []
                for own in shingler.value.sets(batch.column("text")):
                    sizes.append(len(own))
                    keys.append(int(mix(own).sum(dtype=np.uint64)))
                    heads.append(own[: len(own) - required(len(own), percent) + 1] if len(own) else own)
                offsets = np.append(0, np.cumsum([len(h) for h in heads]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("row"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(keys, dtype=np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(heads).view(np.int64))),
                    ],
                    names=["doc_id", "row", "n_shingles", "set_key", "head"],
                )

        kind = dict(self.docs.dtypes)["doc_id"]
        self.rows = stored(
            self.docs.mapInArrow(summarise, f"doc_id {kind}, row long, n_shingles long, set_key long, head array<long>"),
            "shingle-sets",
        )

    def postings(self) -> DataFrame:
        """``token``, its ``place``, ``key`` and ``n`` for each set's first shingles that another set's first ones hold too, and the list's ``lead``.

        The lead is the set with the fewest rarer shingles: of a group of copies,
        one with few changes of its own. A set is listed only where it can still share
        enough from that place on with the smallest set of the list.
        """
        sets = self.rows.where("n_shingles > 0").groupBy("set_key").agg(
            F.first("n_shingles").alias("n"), F.first("head").alias("head")
        )
        every = sets.select(F.col("set_key").alias("key"), "n", F.posexplode("head").alias("place", "token"))
        shared = (
            every.groupBy("token")
            .agg(
                F.min(F.struct("place", "key")).getField("key").alias("lead"),
                F.min("n").alias("least"),
                F.count("*").alias("sets"),
            )
            .where("sets > 1")
        )
        listed = every.join(shared.select("token", "lead", "least"), "token")
        return stored(listed.where(self.reaches("n", "place", "least")).drop("least"), "shingle-postings")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those ``pairs`` (``a``, ``b``) of sets that are similar enough."""
        keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        holders = self.rows.select("set_key", "row").join(keys, "set_key", "left_semi")
        holders = holders.groupBy("set_key").agg(F.min("row").alias("row"))
        texts = stored(self.docs.join(holders, "row").select("set_key", "text"), "shingle-texts")
        a = texts.select(F.col("set_key").alias("a"), F.col("text").alias("a_text"))
        b = texts.select(F.col("set_key").alias("b"), F.col("text").alias("b_text"))
        both = pairs.join(b, "b").join(a, "a").select("a", "a_text", "b", "b_text")
        return stored(both.mapInArrow(_linked(self._shingler, self.percent), "a long, b long"), "shingle-links")

    def fits(self, n: str, m: str) -> Column:
        """Whether sets of these sizes can be similar enough."""
        return (100 * F.col(n) >= self.percent * F.col(m)) & (100 * F.col(m) >= self.percent * F.col(n))

    def reaches(self, n: str, place: str, other: str) -> Column:
        """Whether a set of ``n`` shares enough with one of size ``other`` if it shares nothing before ``place``."""
        return (100 + self.percent) * (F.col(n) - F.col(place)) >= self.percent * (F.col(n) + F.col(other))

    def promising(self, common: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` that can be similar enough, from the lists that hold both.

        ``common``: a row per pair and list, with the sets' sizes ``m`` and ``n`` and
        the shingle's places in them. Sets are in one order, so after the last
        shared place only the rest of the shorter remainder can be shared too.
        """
        early = self.reaches("m", "a_place", "n") & self.reaches("n", "b_place", "m")
        pairs = common.where(self.fits("m", "n") & early).groupBy("a", "b", "m", "n").agg(
            F.count("*").alias("shared"), F.max("a_place").alias("a_last"), F.max("b_place").alias("b_last")
        )
        most = F.col("shared") + F.least(F.col("m") - F.col("a_last"), F.col("n") - F.col("b_last")) - 1
        return pairs.where((100 + self.percent) * most >= self.percent * (F.col("m") + F.col("n")))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id reachable over links, of every row.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` %. A text of fewer words is one shingle.
    Null, empty and blank texts have no shingles and no links. Rows that repeat get
    the same component; a null id does not count as the least.
    """
    search = _Search(docs, width, percent)
    postings = search.postings()

    # First, each set against the one that leads most of its lists. This links most copies at once.
    follower = postings.where("key != lead").select("token", "lead", F.col("key").alias("b"), "n", F.col("place").alias("b_place"))
    leader = postings.where("key = lead").select("token", F.col("key").alias("a"), F.col("n").alias("m"), F.col("place").alias("a_place"))
    led = search.promising(follower.join(leader, "token")).groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
    led = stored(led.select("a", "b"), "shingle-pairs")
    links = search.links(led)

    # Then all pairs in a list that are not linked yet, across components only.
    roots = components(links)
    rooted = postings.select("token", "place", "key", "n").join(roots.withColumnRenamed("node", "key"), "key", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "key")), "shingle-rooted")
    mixed = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    open_ = stored(rooted.join(mixed.select("token"), "token", "left_semi"), "shingle-open")
    # Of each component in a list: its smallest and largest set, and the most that one can still share from there on.
    rest = (100 + percent) * (F.col("n") - F.col("place")) - percent * F.col("n")
    groups = open_.groupBy("token", "root").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max(rest).alias("rest"))
    ahead = groups.select("token", *(F.col(c).alias(f"a_{c}") for c in ("root", "least", "most", "rest")))
    near = (100 * F.col("most") >= percent * F.col("a_least")) & (100 * F.col("a_most") >= percent * F.col("least"))
    near &= (F.col("a_rest") >= percent * F.col("least")) & (F.col("rest") >= percent * F.col("a_least"))
    across = ahead.join(groups, "token").where((F.col("a_root") < F.col("root")) & near)
    a = open_.select("token", F.col("root").alias("a_root"), F.col("key").alias("a"), F.col("n").alias("m"), F.col("place").alias("a_place"))
    b = open_.select("token", "root", F.col("key").alias("b"), "n", F.col("place").alias("b_place"))
    of = across.select(F.col("token").alias("of_token"), F.col("a_root").alias("of_root"), "root", "least", "most")
    fits = (100 * F.col("most") >= percent * F.col("m")) & (100 * F.col("m") >= percent * F.col("least"))
    fits &= search.reaches("m", "a_place", "least")
    some = of.join(a, (F.col("of_token") == F.col("token")) & (F.col("of_root") == F.col("a_root")) & fits)
    pairs = some.select("token", "root", "a", "m", "a_place").join(b, ["token", "root"])
    pairs = stored(search.promising(pairs).select("a", "b"), "shingle-pairs")
    if not pairs.isEmpty():
        more = search.links(pairs)
        if not more.isEmpty():
            roots = components(links.unionByName(more))

    classes = search.rows.groupBy("set_key").agg(F.min("doc_id").alias("least"), F.max("n_shingles").alias("n"))
    classes = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    classes = stored(classes.withColumn("root", F.coalesce("root", "set_key")), "shingle-classes")
    least = stored(classes.groupBy("root").agg(F.min("least").alias("component_id")), "shingle-components")
    named = stored(classes.where("n > 0").join(least, "root").select("set_key", "component_id"), "shingle-components")
    return search.rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first_of_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the row of the least id of each group of similar texts; texts without words all stay."""
    groups = similar_groups(docs, width, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep = groups.select("doc_id").distinct().alias("keep")
    return docs.alias("own").join(keep, F.col("own.doc_id").eqNullSafe(F.col("keep.doc_id")), "left_semi")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 85% of their four-word shingles in common."""
    return similar_groups(read_table(spark, root, "documents"), width=4, percent=85)
