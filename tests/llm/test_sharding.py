"""Shards are equal in rows and in their mixture of sources. All texts are made up."""

import zlib
from collections import Counter, defaultdict

import pytest

from feedkeeper import storage
from feedkeeper.llm import sharding
from tests.llm.support import documents, odd_rows

SIZES = {"hot": 1_001, "b": 400, "c": 33, None: 80, "": 7}


def corpus(spark):
    rows = [(s, k) for s, n in SIZES.items() for k in range(n)]
    return documents(spark, [(i, f"é{k}" * (k % 5), "aa", s) for i, (s, k) in enumerate(rows)])


def by_ranking(docs, shards, seed_order):
    """Shard and slot of every id by sorting all rows at once."""
    sources = defaultdict(list)
    for i, source in docs:
        sources[source].append(i)
    line = []
    for source, ids in sources.items():
        ids.sort(key=seed_order)
        line += [((k + 0.5) / len(ids), "" if source is None else "=" + source, i) for k, i in enumerate(ids)]
    line.sort()
    places, used = {}, Counter()
    for k, (_, _, i) in enumerate(line):
        shard = k * shards // len(line)
        places[i] = (shard, used[shard])
        used[shard] += 1
    return places


@pytest.mark.parametrize("shards", [1, 8, 13])
def test_equals_ranking_all_rows_at_once(spark, shards):
    docs = corpus(spark)
    drawn = {r[0]: r[1] for r in docs.selectExpr("doc_id", f"pmod(xxhash64(doc_id, cast(octet_length(text) + 1 as long), crc32(text), 0), {1 << 40})").collect()}
    found = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_places(docs, shards).collect()}
    rows = [(r["doc_id"], r["source"]) for r in docs.select("doc_id", "source").collect()]
    assert found == by_ranking(rows, shards, lambda i: (drawn[i], i))


def test_every_shard_matches_the_mixture(spark):
    docs = corpus(spark)
    rows = sharding.shard_places(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    held, mixture = Counter(r["shard"] for r in rows), Counter((r["shard"], r["source"]) for r in rows)
    assert set(held) == set(range(8)) and max(held.values()) - min(held.values()) <= 1
    assert all(abs(mixture[k, s] - n / 8) <= 2 for k in range(8) for s, n in SIZES.items())


def test_seeds_shuffle_and_reruns_agree(spark):
    docs = corpus(spark)
    once, again, other = (
        sorted(map(tuple, sharding.shard_places(d, seed=s).collect())) for d, s in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert once == again and once != other


def test_sizes_and_checksums_of_odd_rows(spark):
    rows = odd_rows()
    places = sharding.shard_places(documents(spark, rows), 2).collect()
    bodies = [(text or "").encode() for _, text, *_ in rows]
    assert sorted((r["size"], r["text_crc32"]) for r in places) == sorted((len(b) + 1, zlib.crc32(b)) for b in bodies)
    assert sorted((r["shard"], r["slot"]) for r in places) == [(0, k) for k in range(5)] + [(1, k) for k in range(4)]
    assert sharding.shard_places(documents(spark, [])).count() == 0


def test_written_shards_hold_all_rows_in_order(spark):
    docs, path = corpus(spark), storage.new_run_dir(spark, "test-shards")
    sharding.write_shards(docs, path, 3)
    written = spark.read.parquet(path)
    assert written.drop("shard").exceptAll(docs).count() == 0 and written.count() == docs.count()
    places = {r["doc_id"]: r["shard"] for r in sharding.shard_places(docs, 3).collect()}
    assert {r["doc_id"]: r["shard"] for r in written.select("doc_id", "shard").collect()} == places
