"""The trie equals one that counts every prefix of every conversation. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from feedkeeper.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def counted(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node of the trie, from the members of each prefix."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    rows = []
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(map(str, sorted(i for i in own if len(conversations[i]) == len(prefix))))
        rows.append((
            min(own),
            len(prefix),
            min(members[prefix[:-1]]) if prefix else None,
            len(own),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def trie(spark, conversations, ids=None):
    rows = [(i, k, *turn) for i, turns in conversations.items() for k, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' path", "'x' node_key", "'x' depth")
    return [tuple(r) for r in conversation_trie.prefix_trie(table, ids).select(COLUMNS).collect()]


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("run_turns", [1, 40, 1 << 19])
def test_equals_counting_whatever_the_length_of_runs(spark, monkeypatch, run_turns):
    monkeypatch.setattr(conversation_trie, "RUN_TURNS", run_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    draw = random.Random(run_turns)
    made = {i: [(draw.choice("ua"), "é" * draw.randint(0, 2)) for _ in range(draw.randint(1, 5))] for i in range(250)}
    made |= {i: [("u", "same"), ("a", "answer")] for i in range(1000, 1100)}
    try:
        assert in_order(trie(spark, made)) == in_order(counted(made))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns_end_at_the_root(spark):
    made = {3: [("u", "a")], 4: [("u", "a"), ("a", "b")], 9: [], 12: []}
    ids = spark.createDataFrame([(i,) for i in [*made, 9, None]], "conv_id long")
    assert in_order(trie(spark, made, ids)) == in_order(counted(made))
    assert trie(spark, {}, ids.where("conv_id = 9")) == counted({9: []})


def test_nulls_repeated_rows_and_the_empty_table(spark):
    rows = [(1, 0, None, "a"), (1, None, "u", None), (2, 5, "u", ""), (2, 7, "", "a"), (2, 7, "", "a"), (None, 1, "u", "x")]
    table = spark.createDataFrame(rows, TURNS)
    found = [tuple(r) for r in conversation_trie.prefix_trie(table).select(COLUMNS).collect()]
    first = [("u", ""), ("", "a")]
    assert in_order(found) == in_order(counted({1: first, 2: [*first, ("", "a")]}))
    assert conversation_trie.prefix_trie(table.where("false")).count() == 0


def test_a_very_long_conversation_is_one_path(spark):
    rows = spark.range(60_000).selectExpr("id % 2 conv_id", "id turn", "'u' role", "if(id < 40000, 'ab', string(id)) text")
    nodes = conversation_trie.prefix_trie(rows)
    root = nodes.where("depth = 0").first()
    assert (nodes.count(), root["n_leaves"], root["saved_tokens"]) == (40_001, 2, 40_000)


def test_block_minima_search():
    values = np.array([5, 3, 4, 2, 6, 1, 7])
    minima = conversation_trie.BlockMinima(values)
    pairs = np.array([(i, j) for i in range(7) for j in range(i + 1, 8)]).T
    assert minima.least(*pairs).tolist() == [values[i:j].min() for i, j in pairs.T]
    assert minima.first_at_most(np.array([0, 0, 2, 4]), np.array([5, 2, 3, 1])).tolist() == [0, 3, 3, 5]
