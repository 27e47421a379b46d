"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with
the same columns; the last one returns token ids. ``run`` writes every stage's
result to the shared work folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedkeeper.llm import language, line_dedup, mixing, piece_sampling, similarity
from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without a letter and those that fit no known language."""
    return language.keep_identified(docs, language.fit(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes out passages that an earlier document has, and documents that consist of nothing else."""
    cut = line_dedup.remove_repeated_runs(docs)
    return cut.where("text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return similarity.keep_first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes documents, small sources' more than once, until sources stand at their target weights."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes each text as sampled piece ids that decode to the same text."""
    return piece_sampling.encode_documents(docs, piece_sampling.public_pieces())


STAGES = [
    ("language ID", identify_language),
    ("line dedup", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
