"""The audit equals applying the filters one after another. All texts are made up."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from feedkeeper.llm import filter_audit
from tests.llm.support import documents, odd_rows, sentence

LABELS = "doc_id long, quality int, toxic int"


def fails(i, text, rows) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in rows),
    }
    return "".join(letter for letter, failed in found.items() if failed)


def applied(rows, labels):
    """The audit's rows by filtering, order after order."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    parts = {}
    for i, text, _, source in rows:
        parts.setdefault(source or "", []).append((i, fails(i, text or "", rows)))
    found, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            kept = docs
            for step, letter in enumerate(order, 1):
                removed = [d for d in kept if letter in d[1]]
                kept = [d for d in kept if letter not in d[1]]
                shapley[part, letter] += len(removed)
                found[part, order, step] = [
                    len(kept),
                    len(removed),
                    sum(letter in f for _, f in docs) - len(removed),
                    sum(f == letter for _, f in docs),
                    sum(i in good for i, _ in removed),
                    sum(i in toxic for i, _ in removed),
                ]
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in found.items())


def check(spark, rows, labels):
    steps = filter_audit.audit_filters(documents(spark, rows), spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, steps.collect())) == applied(rows, labels)


def test_equals_filters_applied_in_every_order(spark):
    draw = random.Random(5)
    texts = [
        " ".join(
            (sentence(draw, draw.choice([150, 250]), draw.choice(["ab", "abcdefghij"])), "A" * draw.choice([0, 90]), draw.choice(["", "#"]))
        )
        for _ in range(120)
    ]
    rows = [(i, draw.choice(texts), "aa", draw.choice(["web", "books", "", None])) for i in range(400)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 500, 2)]
    check(spark, rows, labels)


def test_odd_rows_and_the_empty_table(spark):
    check(spark, odd_rows(), [(1, 0, 1), (1, 1, 0), (None, 1, 1), (3, None, None)])
    assert filter_audit.audit_filters(documents(spark, []), spark.createDataFrame([], LABELS)).count() == 0


def test_walk_equals_summing_untouched_sets():
    cells = np.random.default_rng(3).integers(0, 9, (2, 32))
    untouched = np.array([[s & f == 0 for f in range(32)] for s in range(32)])
    assert (filter_audit.walk(cells) == cells @ untouched.T).all()
