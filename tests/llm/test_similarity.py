"""Groups of near copies, compared with all pairs of small tables."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from feedkeeper.llm import similarity
from tests.llm.support import documents, odd_rows, sentence


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def groups_of_all_pairs(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in texts}


def changed(draw: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = sentence(draw, 1, "klmnop")
    return " ".join(words)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    draw = random.Random(width)
    texts: dict[int, str | None] = {}
    for _ in range(6):
        base = sentence(draw, draw.randint(40, 150))
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 8):
            texts[len(texts)] = changed(draw, base, edits)
        # A long passage in texts that are otherwise different.
        texts[len(texts)] = base + " " + sentence(draw, 60)
    texts |= {len(texts) + k: t for k, t in enumerate([None, "", " ", "Few words", "few WORDS", "É few", "é few"])}

    found = similarity.similar_groups(documents(spark, [(i, t, "aa", "s") for i, t in texts.items()]), width, percent)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: r["component_id"] for i, r in rows.items()} == groups_of_all_pairs(texts, width, percent)
    assert {i: r["n_shingles"] for i, r in rows.items()} == {i: len(shingles(t, width)) for i, t in texts.items()}


def test_divide_skip_finds_what_counting_finds():
    draw = np.random.default_rng(3)
    for _ in range(200):
        query = np.unique(draw.integers(0, 60, 40))
        sets = [np.unique(draw.integers(0, 60, draw.integers(1, 60))) for _ in range(8)]
        both = [len(np.intersect1d(query, s)) for s in sets]
        expected = [k for k, s in enumerate(sets) if 100 * both[k] >= 50 * (len(query) + len(s) - both[k])]
        assert sorted(similarity.divide_skip(query, sets, 50)) == expected


def test_odd_rows_keep_their_columns_and_one_of_each_group(spark):
    docs = documents(spark, [*odd_rows(), (9, odd_rows()[0][1], "aa", "web")])
    kept = similarity.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    # 5 and 9 are near copies of 1, whose row is there twice.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 1, 2, 3, 4, 6, 7]


def test_empty_table_has_no_groups(spark):
    assert similarity.similar_groups(documents(spark, [])).count() == 0
