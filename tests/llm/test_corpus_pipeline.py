"""The stages from documents to token ids, on a small made-up corpus."""

import random

import corpus_pipeline
from feedkeeper.llm.blocks import stored
from feedkeeper.tables import read_table
from tests.llm.support import documents, odd_rows, sentence


def test_every_stage_takes_effect_and_keeps_the_columns(spark, workdir):
    draw = random.Random(10)
    passage = "\n".join(sentence(draw, 12) for _ in range(6))
    rows = [(100 + i, sentence(draw, 60), "aa", "web") for i in range(30)]
    rows += [
        (200, "12 34", "aa", "web"),  # no letters
        (201, "intro words\n" + passage, "aa", "web"),
        (202, passage, "aa", "web"),  # only a passage that another text has
        (203, rows[0][1], "aa", "web"),  # a copy
    ]
    documents(spark, [*odd_rows(), *rows]).write.parquet(f"{workdir}/documents.parquet")
    docs = read_table(spark, workdir, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, workdir), "stage")
        assert result.columns == docs.columns
        docs = result
        left[name] = {r["doc_id"] for r in docs.collect()}
    assert not left["language ID"] & {2, 3, 4, 200} and {201, 202, 203} <= left["language ID"]
    assert 201 in left["line dedup"] and 202 not in left["line dedup"]
    assert 100 in left["near copies"] and 203 not in left["near copies"]
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, workdir)
    assert ids.count() == docs.count() and ids.where("not lossless").isEmpty()


def test_an_empty_table_gives_no_ids(spark, workdir):
    documents(spark, []).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
