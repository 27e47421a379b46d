"""Removal of repeated runs of lines, on texts whose result is plain to see."""

from feedkeeper.llm.line_dedup import remove_repeated_runs
from tests.llm.support import documents, odd_rows

PASSAGE = "a b c\nd e f\n\ng h i"


def cut(spark, texts: dict[int, str | None], min_words: int = 7) -> dict[int, str | None]:
    docs = documents(spark, [(i, t, "aa", "s") for i, t in texts.items()])
    result = remove_repeated_runs(docs, min_words)
    assert result.columns == docs.columns
    return {r["doc_id"]: r["text"] for r in result.collect()}


def test_later_copies_of_a_passage_go_and_the_rest_stays(spark):
    texts = {
        1: "first\n" + PASSAGE + "\nlast",
        2: "second\n" + PASSAGE + "\nend",
        3: PASSAGE,
        4: "a b c\nd e f\nother words follow",
        5: PASSAGE + "\nbetween\n" + PASSAGE,
        6: None,
        7: "",
        8: "own\ntext",
    }
    assert cut(spark, texts) == {**texts, 2: "second\nend", 3: "", 5: "between"}


def test_repeats_within_one_text_keep_the_first(spark):
    assert cut(spark, {1: PASSAGE + "\nbetween\n" + PASSAGE}) == {1: PASSAGE + "\nbetween"}


def test_a_run_longer_than_the_least_is_removed_whole(spark):
    lines = "\n".join(f"w{k} x{k} y{k}" for k in range(20))
    texts = {1: lines, 2: "new\n" + lines + "\nend", 3: "\n".join(lines.split("\n")[5:15])}
    assert cut(spark, texts) == {1: lines, 2: "new\nend", 3: ""}


def test_short_repeats_stay(spark):
    texts = {1: "a b c\nd e f", 2: "a b c\nd e f"}
    assert cut(spark, texts) == texts


def test_a_repeated_row_counts_as_one_document(spark):
    for passage in (PASSAGE, "one line of more than seven words in all"):
        rows = [(1, passage, "aa", "s")] * 2 + [(2, "second\n" + passage, "aa", "s"), (3, passage + "\nend", "aa", "s")]
        found = remove_repeated_runs(documents(spark, rows), 7).select("doc_id", "text").collect()
        assert sorted(map(tuple, found)) == [(1, passage), (1, passage), (2, "second"), (3, "end")]


def test_odd_rows_and_the_empty_table(spark):
    docs = documents(spark, odd_rows())
    rows = remove_repeated_runs(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, docs.collect()))
    assert remove_repeated_runs(documents(spark, [])).count() == 0
