"""Shards of equal size and mixture. All rows are made up."""

import zlib
from collections import Counter

import pytest
from tallyworks.llm.sharding import mixture_shards, numbered

SCHEMA = "doc_id long, text string, source string, place long, total long"


@pytest.fixture(scope="module")
def rows():
    sources = ["big"] * 500 + ["mid"] * 200 + ["small"] * 30 + [None] * 20 + [""] * 5 + ["one"]
    return [(k, None if k % 9 == 0 else f"é text {k % 50}", s, 7, 7) for k, s in enumerate(sources)] + [(3, "twice", "big", 7, 7)] * 2


def test_shards_have_equal_sizes_and_the_corpus_mixture(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mixture_shards(docs, "source", 7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((k, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, *_ in rows)
    by_shard = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for source, n in Counter(r[2] for r in rows).items():
        each = Counter(r.shard for r in found if r.source == source)
        assert all(abs(each[s] - n / 7) <= 2 for s in range(7))
    again = mixture_shards(docs.repartition(3), "source", 7)
    assert {(r.doc_id, r.shard) for r in again.collect()} == {(r.doc_id, r.shard) for r in found}


def test_fewer_rows_than_shards_and_none(spark, rows):
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert sorted(r.slot for r in mixture_shards(few, "source", 16).collect()) == [0, 0, 0]
    assert mixture_shards(few.where("doc_id < 0"), "source", 16).count() == 0


def test_numbers_follow_the_order(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS g", "-id AS key").repartition(6)
    assert all(r.place == 999 - r.id for r in numbered(df, ["key"]).collect())
    assert all(r.place == (999 - r.id) // 3 for r in numbered(df, ["key"], within="g").collect())
