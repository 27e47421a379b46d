"""Measures of the quality rules against a plain version, and the weight of a host's verdict."""

import random
import re

from feedkeeper.llm import quality_rules
from tests.llm.support import documents, odd_rows, sentence


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_version(spark):
    draw = random.Random(4)
    texts = [None, "", " ", "a b c d e a b c d e", "# * x\n# * x\n\n\n \x0b\n", "x\x0by z w \x85 é\U0001f600"]
    texts += ["\n".join(" ".join(draw.choices("ab#", k=draw.randint(0, 7))) for _ in range(12)) for _ in range(40)]
    rows = quality_rules.measure(documents(spark, [(i, t, "aa", "s") for i, t in enumerate(texts)])).collect()
    found = {
        r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows
    }
    assert found == {i: measured(t) for i, t in enumerate(texts)}


def test_a_hosts_failures_count_against_suspect_texts_only(spark):
    draw = random.Random(5)
    clean = lambda: sentence(draw, 40)
    suspect = lambda: sentence(draw, 40).replace(" ", " # * $ ")
    rows = [(i, clean(), "aa", "good") for i in range(50)] + [(50, suspect(), "aa", "good")]
    rows += [(100 + i, "too short", "aa", "bad") for i in range(40)] + [(201, suspect(), "aa", "bad")]
    rows += [(200 + 10 * i, clean(), "aa", "bad") for i in range(10)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(documents(spark, rows)).collect()}
    assert all(kept[i] for i in range(51))
    assert not any(kept[100 + i] for i in range(40))
    assert all(kept[200 + 10 * i] for i in range(10)) and not kept[201]


def test_odd_rows_and_the_empty_table(spark):
    docs = documents(spark, odd_rows())
    rows = quality_rules.judge(docs, host="source").collect()
    assert len(rows) == docs.count() and all(r["kept"] is not None for r in rows)
    assert quality_rules.judge(documents(spark, [])).count() == 0
