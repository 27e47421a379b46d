"""Mixes come near their targets, repeat nothing more than three times and agree between runs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedkeeper.llm import mixing
from tests.llm.support import documents, odd_rows


def corpus(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), "aa", "abc"[min(2, i % 7)]) for i in range(2_000)]
    return documents(spark, [*rows, (2_000, None, "aa", "a"), (2_001, "w w", "aa", None)])


def test_targets_follow_weights_up_to_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 500), ("c", 300), (None, 100)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights are 5, 2, 1 and 5 again; "a" and the null source are full at 300 each, the others share 400.
    assert targets == pytest.approx({"a": 300, "b": 800 / 3, "c": 400 / 3, None: 300})


def test_taken_words_come_near_the_targets(spark):
    rows = mixing.mixed_amounts(corpus(spark)).join(corpus(spark).select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] in [k * r["size"] for k in range(4)]
    assert len(rows) == 2_002
    assert all(abs(taken[s] - t) <= max(10, 0.01 * t) for s, t in target.items())
    assert sum(taken.values()) <= sum(r["size"] for r in rows)


def test_reruns_agree_whatever_the_partitions(spark):
    once = sorted(mixing.mixed_amounts(corpus(spark)).collect())
    assert once == sorted(mixing.mixed_amounts(corpus(spark).repartition(5)).collect())


def test_the_mix_holds_each_row_as_often_as_it_was_taken(spark):
    docs = corpus(spark)
    amounts = {r["doc_id"]: r["taken"] // r["size"] for r in mixing.mixed_amounts(docs).where("size > 0").collect()}
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    counts = Counter(r["doc_id"] for r in mix.select("doc_id").collect())
    assert counts == Counter({i: n for i, n in amounts.items() if n})


def test_odd_rows_and_the_empty_table(spark):
    docs = documents(spark, odd_rows())
    assert mixing.mixed_amounts(docs).count() == docs.count()
    assert mixing.mix_documents(docs).where(F.trim("text") == "").count() == 0
    assert mixing.mixed_amounts(documents(spark, [])).count() == 0
    assert mixing.mix_documents(documents(spark, [])).count() == 0


def test_a_source_without_words_takes_no_part(spark):
    rows = [(i, "w " * (i % 5 + 1), "aa", "b") for i in range(50)] + [(60, None, "aa", "a"), (61, " \n", "aa", "a"), (62, "w", "aa", "c")]
    amounts = {r["doc_id"]: r for r in mixing.mixed_amounts(documents(spark, rows)).collect()}
    assert [(amounts[i]["source_size"], amounts[i]["target"], amounts[i]["taken"]) for i in (60, 61)] == [(0, 0.0, 0)] * 2
    assert sum(r["taken"] for r in amounts.values()) >= 140
    assert mixing.mix_documents(documents(spark, rows)).where("doc_id in (60, 61)").count() == 0
