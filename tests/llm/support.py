"""Small tables for the tests of this folder. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for columns of their own.
CLASHING = ("own", "key", "row", "host", "size", "keep", "doc", "cuts", "taken_id", "score")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of ``(doc_id, text, lang, source)`` rows, with extra columns of clashing names."""
    full = [(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in rows]
    table = spark.createDataFrame(full, DOCUMENTS)
    return table.select("*", *(F.lit(name).alias(name) for name in CLASHING))


def sentence(draw: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null in any column, empty, blank and very long texts, and rows that repeat."""
    draw = random.Random(1)
    plain = sentence(draw, 80)
    return [
        (1, plain, "aa", "web"),
        (1, plain, "aa", "web"),
        (2, None, "aa", "web"),
        (3, "", None, "web"),
        (4, " \n\t ", "aa", None),
        (5, "é" * 9 + "   \U0001f600 " + plain, None, None),
        (6, sentence(draw, 30_000), "aa", "books"),
        (7, "one\n\ntwo", "aa", "books"),
        (None, sentence(draw, 40), "aa", "books"),
    ]
