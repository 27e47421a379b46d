"""Language and quality models, by their accuracy on texts they haven't seen."""

import random

import numpy as np

from feedkeeper.llm import language, quality_model
from tests.llm.support import documents, odd_rows, sentence

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "рстуфхцч"}


def spoken(seed: int, each: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = [(sentence(draw, draw.randint(5, 60), letters), lang) for lang, letters in LETTERS.items() for _ in range(each)]
    return [(i, text, lang, "s") for i, (text, lang) in enumerate(rows)]


def test_languages_of_unseen_texts(spark):
    model = language.fit(documents(spark, spoken(1, 40)))
    rows = spoken(2, 30)
    found = {r["doc_id"]: r for r in language.identify(documents(spark, rows), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_a_rare_language_is_learned_from_all_its_rows(spark):
    docs = documents(spark, [r for r in spoken(1, 300) if r[2] != "bb" or r[0] % 50 == 0])
    whole, thinned = language.fit(docs), language.fit(docs, 20)
    rare, common = whole.languages.index("bb"), whole.languages.index("aa")
    assert np.array_equal(whole.prior, thinned.prior)
    assert np.array_equal(whole.weights[:, rare], thinned.weights[:, rare])
    assert not np.array_equal(whole.weights[:, common], thinned.weights[:, common])


def test_texts_without_letters_have_no_language(spark):
    model = language.fit(documents(spark, spoken(1, 10)))
    docs = documents(spark, [(1, None, "aa", "s"), (2, "", "aa", "s"), (3, "12 + 3", "aa", "s"), (4, "abc abd", None, "s")])
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()} == {
        1: "und", 2: "und", 3: "und", 4: "aa",
    }
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [4]


def test_language_of_odd_rows_and_without_anything_to_learn(spark):
    docs, none = documents(spark, odd_rows()), documents(spark, [])
    model = language.fit(docs)
    assert language.identify(docs, model).count() == docs.count()
    assert language.identify(none, model).count() == 0
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(none)).collect()} == {"und"}


def graded(seed: int, each: int) -> list[tuple[str, int]]:
    """Good texts use one stock of phrases, bad ones another."""
    phrases = {q: [sentence(random.Random(100 * q + k), 6) for k in range(40)] for q in (0, 1)}
    draw = random.Random(seed)
    return [(". ".join(draw.choices(phrases[q], k=draw.randint(4, 12))), q) for q in (0, 1) for _ in range(each)]


def labelled(spark, rows: list[tuple]):
    """Documents of the given texts, and their labels."""
    docs = documents(spark, [(i, text, "aa", "s") for i, (text, _) in enumerate(rows)])
    return docs, spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows)], "doc_id long, quality int")


def test_quality_of_unseen_texts(spark):
    model = quality_model.fit(*labelled(spark, graded(1, 60)))
    rows = graded(2, 40)
    docs = documents(spark, [(i, text, "aa", "s") for i, (text, _) in enumerate(rows)])
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (q == 1) for i, (_, q) in enumerate(rows)) >= 0.95 * len(rows)


def test_quality_shows_after_a_long_opening_that_all_texts_share(spark):
    opening = sentence(random.Random(9), 900)
    model = quality_model.fit(*labelled(spark, [(f"{opening}. {text}", q) for text, q in graded(1, 60)]))
    scorer = quality_model.Scorer(model)
    rows = graded(2, 40)
    assert sum((scorer.score(f"{opening}. {text}") >= 0.5) == (q == 1) for text, q in rows) >= 0.9 * len(rows)


def test_quality_of_odd_rows_and_without_anything_to_learn(spark):
    docs = documents(spark, odd_rows())
    for rows in ([], [("good text", 1)], [("good", 1), (None, 0), ("bad", None)], graded(1, 5)):
        model = quality_model.fit(*labelled(spark, rows))
        scores = [r["score"] for r in quality_model.score(docs, model).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality_model.score(documents(spark, []), model).count() == 0


def test_labelled_sample_is_bounded_and_counts_repeats_once(spark):
    docs, labels = labelled(spark, graded(3, 20))
    docs, labels = docs.unionByName(docs), labels.unionByName(labels).unionByName(labels)
    every = quality_model.labelled_sample(docs, labels)
    assert sorted(map(tuple, every.collect())) == sorted(graded(3, 20))
    some = set(map(tuple, quality_model.labelled_sample(docs, labels, 7).collect()))
    assert len(some) == 7 and some <= set(graded(3, 20))


def test_a_rare_label_still_counts(spark):
    good = [text for text, q in graded(5, 60) if q == 1]
    bad = [text for text, q in graded(6, 60) if q == 0]
    docs = spark.range(60_000).selectExpr("id doc_id", f"element_at(array({', '.join(map(repr, good))}), cast(id % {len(good)} + 1 as int)) text")
    docs = docs.unionByName(spark.createDataFrame([(-k - 1, text) for k, text in enumerate(bad[:6])], "doc_id long, text string"))
    labels = docs.selectExpr("doc_id", "if(doc_id < 0, 0, 1) quality")
    sampled = quality_model.labelled_sample(docs, labels, 400).groupBy("quality").count().collect()
    assert dict(map(tuple, sampled)) == {0: 6, 1: 200}
    scorer = quality_model.Scorer(quality_model.fit(docs, labels, 400))
    rows = graded(7, 40)
    worst = max(scorer.score(text) for text, q in rows if q == 0)
    assert sum(scorer.score(text) > worst for text, q in rows if q == 1) >= 0.9 * sum(q for _, q in rows)
