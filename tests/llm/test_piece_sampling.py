"""Sampled pieces decode to the same text, and the same keys draw the same pieces."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedkeeper.llm import piece_sampling
from tests.llm.support import documents, odd_rows


@pytest.fixture(scope="module")
def pieces():
    return piece_sampling.public_pieces()


def encoded(pieces, rows: list[str], keys: list[int]) -> list[list[int]]:
    ids, places = piece_sampling.encode(pieces, rows, np.array(keys, dtype=np.uint64))
    return [ids[a:b].tolist() for a, b in zip(places, places[1:])]


@settings(max_examples=200, deadline=None)
@given(rows=st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1, max_size=5))
def test_any_text_survives_the_round_trip(pieces, rows):
    assert [piece_sampling.decode(pieces, ids) for ids in encoded(pieces, rows, list(range(len(rows))))] == rows


def test_draws_depend_on_the_key_alone(pieces):
    text = "some ordinary sentence with several longer words " * 5
    one, two, three = encoded(pieces, [text, "other text", text], [1, 2, 3])
    assert one != three
    assert encoded(pieces, ["more", text], [7, 1])[1] == one
    assert encoded(pieces, [text], [3])[0] == three


def test_odd_rows_and_the_empty_table(spark, pieces):
    docs = documents(spark, odd_rows())
    rows = piece_sampling.encode_documents(docs, pieces).collect()
    assert len(rows) == docs.count() and all(r["lossless"] and r["n_ids"] == len(r["ids"]) for r in rows)
    assert {r["n_ids"] for r in rows if r["doc_id"] in (2, 3)} == {0}
    assert piece_sampling.encode_documents(documents(spark, []), pieces).count() == 0
