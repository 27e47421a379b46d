"""Exact search against brute force, over one shard and over many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedkeeper.llm import vector_search

VECTORS = "vec_id long, vector array<long>"


def brute(rows: list[tuple[int, list[int]]], k: int) -> set[tuple[int, int, int, int]]:
    out = set()
    for query, own in rows:
        if query % 5 == 0:
            scores = sorted((-int(np.dot(own, v)), i) for i, v in rows if i != query)
            out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("shard_rows, query_rows", [(16_384, 4_096), (60, 7)])
def test_matches_equal_brute_force(spark, monkeypatch, shard_rows, query_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    draw = np.random.default_rng(9)
    # Few distinct values, so that many scores tie; the last 50 vectors are equal.
    rows = [(i, draw.integers(-3, 4, 6).tolist()) for i in range(250)] + [(i, [1] * 6) for i in range(250, 300)]
    table = spark.createDataFrame([*rows, (None, [1] * 6), (1_000, None)], VECTORS).withColumn("floor", F.lit(0))
    found = vector_search.top_k(table, F.col("vec_id") % 5 == 0, 8).collect()
    assert {tuple(r) for r in found} == brute(rows, 8) and len(found) == 60 * 8


def test_repeated_rows_count_once_and_other_vectors_of_an_id_take_part(spark):
    rows = [(i, [i, 1]) for i in range(12)]
    repeated = spark.createDataFrame(rows + rows[:8], VECTORS)
    found = vector_search.top_k(repeated, F.col("vec_id") % 5 == 0, 6).collect()
    assert {tuple(r) for r in found} == brute(rows, 6) and len(found) == 3 * 6
    two = spark.createDataFrame([(0, [1, 0]), (0, [0, 1]), (1, [5, 3]), (2, [4, 1])], VECTORS)
    found = vector_search.top_k(two, F.col("vec_id") == 0, 3).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 5), (0, 2, 2, 4), (0, 3, 1, 3)]


def test_fewer_vectors_than_asked_for_and_the_empty_table(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [0, 0])]
    found = vector_search.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 11), (0, 2, 2, 0)}
    assert vector_search.top_k(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).count() == 0


def test_vectors_with_null_or_non_finite_components_take_no_part(spark, workdir):
    rows = [(0, [0.5, 1.0]), (1, [-0.01, 0.25]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{workdir}/embeddings.parquet")
    # floor(64 * -0.01) is -1.
    assert [tuple(r) for r in vector_search.nearest_embeddings(spark, workdir).collect()] == [(0, 1, 1, 32 * -1 + 64 * 16)]


def test_regions_out_of_reach_are_skipped_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    met = []
    routed = vector_search._routed

    def noted(boxes, width, home):
        met.append((boxes, width, home))
        return routed(boxes, width, home)

    monkeypatch.setattr(vector_search, "_routed", noted)
    draw = np.random.default_rng(3)
    # Four far corners: a query's best matches all lie in its own.
    corners = np.array([[90, 90], [90, -90], [-90, 90], [-90, -90]])
    rows = [(i, (corners[i % 4] + draw.integers(-5, 6, 2)).tolist()) for i in range(200)]
    found = vector_search.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, 4).collect()
    assert {tuple(r) for r in found} == brute(rows, 4)
    (_, low, high), _, home = met[-1]
    queries = np.array([v for i, v in rows if i % 5 == 0], dtype=float)
    fourth = np.array([[r["score"] for r in found if r["query_id"] == i and r["rank"] == 4] for i in range(0, 200, 5)])
    assert not home and len(low) == 4
    assert (vector_search.reachable(queries, low, high) >= fourth).sum() == len(queries)
