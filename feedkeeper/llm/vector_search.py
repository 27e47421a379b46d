"""Exact top-k search by inner product, with a KD-tree in each shard.

Median splits cut the space into regions, and a region's vectors into shards of bounded size. Each
region knows the tight box around its vectors, and with it the best score a query can reach there.
A query first visits a shard of its most promising region. Its k-th score there is passed on: only
regions that can reach it are visited, the others are skipped whole.

In a shard, a tree halves the vectors at the median of their widest component. A query visits the
leaves from the best bound down, and stops where none can reach its k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 256

# Regions at most, and vectors that their borders are drawn from.
REGIONS = 1_024
BORDER_ROWS = 16_384

FOUND = "query_id long, vec_id long, score long"


@dataclass
class Regions:
    """Parts of the space, halved again and again at the median of a component; node n has the halves 2n+1 and 2n+2."""

    axes: np.ndarray
    cuts: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The region of each vector."""
        node = np.zeros(len(vectors), dtype=np.int64)
        while len(node) and node[0] < len(self.axes):
            node = 2 * node + 1 + (vectors[np.arange(len(node)), self.axes[node]] > self.cuts[node])
        return node - len(self.axes)


def split_space(sample: np.ndarray, count: int) -> Regions:
    """At least ``count`` regions with about equal shares of the sample."""
    nodes, axes, cuts = [sample], [], []
    while len(nodes) < count:
        halves = []
        for own in nodes:
            axis = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            axes.append(axis)
            cuts.append(cut)
            halves += [own[own[:, axis] <= cut], own[own[:, axis] > cut]]
        nodes = halves
    return Regions(np.array(axes, dtype=np.int64), np.array(cuts))


def reachable(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The best score that each query can reach in each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def _leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: median splits along the widest component, equal vectors included."""
    open_, done = [np.arange(len(vectors))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        own = vectors[rows]
        axis = int((own.max(axis=0) - own.min(axis=0)).argmax())
        order = np.argpartition(own[:, axis], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def search(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, row numbers and scores of each query's ``k`` best vectors that reach its ``floor``.

    Equal scores go to the smaller id, and a query never finds its own id.
    """
    leaves = [rows[np.argsort(ids[rows])] for rows in _leaves(vectors)]
    high = np.stack([vectors[rows].max(axis=0) for rows in leaves])
    low = np.stack([vectors[rows].min(axis=0) for rows in leaves])
    bounds = reachable(queries, low, high)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.repeat(floor[:, None], k, axis=1)  # the k highest scores so far; the last column is the k-th
    found = []
    for turn in range(len(leaves)):
        leaf = visits[:, turn]
        going = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= best[:, -1])
        if not len(going):
            break
        order = going[np.argsort(leaf[going], kind="stable")]
        for group in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            rows = leaves[leaf[group[0]]]
            scores = queries[group] @ vectors[rows].T
            other = query_ids[group][:, None] != ids[rows][None, :]
            at, column = np.nonzero(other & (scores >= best[group, -1:]))
            if len(at) > k * len(group):
                # Many scores tie: the k best of each query, smaller ids first, are all that can count.
                own = np.where(other, scores, -np.inf)
                column = np.argsort(-own, axis=1, kind="stable")[:, :k]
                at, column = np.repeat(np.arange(len(group)), column.shape[1]), column.ravel()
                reaching = own[at, column] >= best[group[at], -1]
                at, column = at[reaching], column[reaching]
            found.append((group[at], rows[column], scores[at, column]))
            seen = np.concatenate((best[group], np.where(other, scores, best[group, -1:])), axis=1)
            seen.partition(seen.shape[1] - k, axis=1)
            best[group] = -np.sort(-seen[:, -k:], axis=1)
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    of, rows, scores = (np.concatenate(x) for x in zip(*found))
    keep = scores >= best[of, -1]
    of, rows, scores = of[keep], rows[keep], scores[keep]
    order = np.lexsort((ids[rows], -scores, of))
    of, rows, scores = of[order], rows[order], scores[order]
    rank = np.arange(len(of)) - np.searchsorted(of, of)
    return of[rank < k], rows[rank < k], scores[rank < k]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers as floats, which hold their sums exactly; short vectors end in zeros."""
    out = np.zeros((len(column), width))
    lengths = np.asarray(pc.list_value_length(column))
    out[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(column))
    return out


def _search_shard(k: int, width: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
        none = np.zeros(0, dtype=np.int64)
        of, at, scores = none, none, none
        if len(ids) and len(query_ids):
            floor = queries.column("floor").to_numpy()
            asked, held = (_matrix(t.column("vector"), width) for t in (queries, vectors))
            of, at, scores = search(asked, query_ids, floor, held, ids, k)
        return pa.table({"query_id": query_ids[of], "vec_id": ids[at], "score": scores.astype(np.int64)})

    return run


def _placed(regions: Regions, width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = regions.of(_matrix(batch.column("vector"), width))
            yield batch.append_column("region", pa.array(own, pa.int32()))

    return run


def _corners(regions: int, width: int):
    """The box around each region's vectors in one task, a row for each component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((regions, width), np.inf), np.full((regions, width), -np.inf)
        n = np.zeros(regions, dtype=np.int64)
        for batch in batches:
            own, vectors = batch.column("region").to_numpy(), _matrix(batch.column("vector"), width)
            order = np.argsort(own, kind="stable")
            starts = np.flatnonzero(np.diff(own[order], prepend=-1))
            if len(starts):
                at, vectors = own[order][starts], vectors[order]
                low[at] = np.minimum(low[at], np.minimum.reduceat(vectors, starts))
                high[at] = np.maximum(high[at], np.maximum.reduceat(vectors, starts))
            n += np.bincount(own, minlength=regions)
        region, component = np.divmod(np.flatnonzero(np.repeat(n > 0, width)), width)
        columns = [region, component, low[region, component], high[region, component], n[region]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["region", "component", "low", "high", "n"])

    return run


def _routed(boxes: tuple[np.ndarray, np.ndarray, np.ndarray], width: int, home: bool):
    """Adds the ``visits`` of each query: its most promising region (``home``), or all that can reach its ``floor``."""
    region, low, high = boxes

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1_024):
                batch = whole.slice(start, 1_024)
                best = reachable(_matrix(batch.column("vector"), width), low, high)
                if home:
                    visits = region[best.argmax(axis=1)][:, None].tolist()
                else:
                    visits = [region[row].tolist() for row in best >= batch.column("floor").to_numpy()[:, None]]
                yield batch.append_column("visits", pa.array(visits, pa.list_(pa.int32())))

    return run


def _looked_up(values: dict[int, int], key: str) -> Column:
    """The value of each region, of which there are at most ``REGIONS``."""
    return F.create_map(*(F.lit(x) for item in values.items() for x in item))[F.col(key)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and an array of integers, ``vector``; scores are
    exact while they stay under 2**53. Null ids or vectors take no part. Rows
    equal in id and vector count once. Different vectors of one id all take part,
    and a query's ranks are then those of its best pairs of vectors. Queries
    of neighbouring regions form blocks, and a shard meets only blocks with a query that can find
    something there. No task holds more than ``SHARD_ROWS`` vectors and twice ``QUERY_ROWS`` queries, about.
    """
    spark: SparkSession = vectors.sparkSession
    rows = stored(
        vectors.where("vec_id is not null and vector is not null")
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), is_query.alias("is_query"))
        .groupBy("vec_id", "vector")
        .agg(F.bool_or("is_query").alias("is_query")),
        "search-vectors",
    )
    total, longest = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, dealt = max(1, longest), F.xxhash64("vec_id", "vector")
    sample = rows.select("vector").orderBy(dealt).limit(BORDER_ROWS).toArrow()
    regions = split_space(_matrix(sample.column("vector"), width), min(REGIONS, -(-total // SHARD_ROWS)))
    count = len(regions.axes) + 1
    placed = stored(rows.mapInArrow(_placed(regions, width), "vec_id long, vector array<long>, is_query boolean, region int"), "search-regions")
    corners = (
        placed.mapInArrow(_corners(count, width), "region long, component long, low double, high double, n long")
        .groupBy("region", "component")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        .orderBy("region", "component")
        .toArrow()
    )
    region, low, high, sizes = (corners.column(c).to_numpy().reshape(-1, width) for c in ("region", "low", "high", "n"))
    boxes = region[:, 0], low, high
    parts = {int(r): -(-int(n) // SHARD_ROWS) for r, n in zip(region[:, 0], sizes[:, 0])}
    held = placed.select("vec_id", "vector", "region", F.pmod(dealt, _looked_up(parts, "region")).cast("int").alias("part"))

    # Queries with the same home form a block, or several; small ones share theirs with the next.
    lowest = F.lit(-float(2**62))
    asked = "vec_id long, vector array<long>, floor double"
    at_home = placed.where("is_query").select("vec_id", "vector", lowest.alias("floor"))
    at_home = stored(
        at_home.mapInArrow(_routed(boxes, width, True), f"{asked}, visits array<int>").withColumn("home", F.col("visits")[0]),
        "search-queries",
    )
    first, span, before = {}, {}, 0
    for home, n in sorted(map(tuple, at_home.groupBy("home").count().collect())):
        first[home], span[home] = before // QUERY_ROWS, -(-n // QUERY_ROWS)
        before += n
    if not before:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    block = (_looked_up(first, "home") + F.pmod(dealt, _looked_up(span, "home"))).cast("int").alias("block")

    def meet(queries: DataFrame) -> DataFrame:
        shard = ["region", "part"]
        # Fresh column ids let Spark tell these columns from those of the queries.
        wanted = queries.select(*(F.col(c).alias(c) for c in (*shard, "block"))).distinct()
        met = held.join(wanted, shard).groupBy(*shard, "block")
        return queries.groupBy(*shard, "block").cogroup(met).applyInArrow(_search_shard(k, width), FOUND)

    own = at_home.select("vec_id", "vector", "floor", F.col("home").alias("region"), F.lit(0).alias("part"), block)
    found = stored(meet(own), "search-first")
    if sum(parts.values()) > 1:
        reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth")
        )
        others = at_home.select("vec_id", "vector", "home", block).join(reached, "vec_id", "left")
        others = others.select("vec_id", "vector", F.coalesce("kth", lowest).alias("floor"), "home", "block")
        others = others.mapInArrow(_routed(boxes, width, False), f"{asked}, home int, block int, visits array<int>")
        others = others.withColumn("region", F.explode("visits")).drop("visits")
        others = others.withColumn("part", F.explode(F.sequence(F.lit(0), _looked_up(parts, "region") - 1)))
        found = found.unionByName(meet(stored(others.where("region != home or part > 0"), "search-visits")))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in steps of 1/64."""
    rows = read_table(spark, root, "embeddings")
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(64 * value(x)).cast("long"))
    return top_k(rows.select("vec_id", F.when(finite, steps).alias("vector")), F.col("vec_id") % 20 == 0)
