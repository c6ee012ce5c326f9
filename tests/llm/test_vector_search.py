"""Top-k by inner product against scoring everything. All vectors are made up."""

import numpy as np
import pytest

from tallyworks.llm import vector_search as V

SCHEMA = "id long, vector array<bigint>, score long, block string"


def searched(rows, queries, k):
    fit = [(i, v) for i, v, *_ in rows if i is not None and v is not None and None not in v]
    out = []
    for q, vector, *_ in (r for r in fit_queries(queries, fit)):
        scores = sorted((-max(-V.MOST, min(V.MOST, sum(a * b for a, b in zip(vector, v)))), i) for i, v in fit if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def fit_queries(queries, fit):
    return [(i, v) for i, v in fit if i in queries]


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_best_scores_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(V, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    rows = [(k, v.tolist(), 1, "clash") for k, v in enumerate(rng.integers(-300, 300, (150, 12)))]
    rows += [(200 + k, v.tolist(), 1, "") for k, v in enumerate(rng.integers(-1, 2, (60, 12)))]  # many ties
    rows += [(300, None, 1, ""), (301, [], 1, ""), (302, [1, None], 1, ""), (None, [1, 2], 1, ""), (303, [5, 5], 1, ""), (304, [2**40, 1], 1, ""), (310, [2**33, 7], 1, ""), (315, [-(2**62), 2**62], 1, ""), (320, [], 1, ""), (305, [2**30, -(2**30), 3], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    queries = [i for i, *_ in rows if i is not None and i % 5 == 0]
    found = V.nearest_vectors(table, table.where("id % 5 = 0"), k=6)
    assert sorted(map(tuple, found.collect())) == searched(rows, queries, 6)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(1, [1, 2], 0, ""), (2, [3, 4], 0, "")], SCHEMA)
    assert list(map(tuple, V.nearest_vectors(table, table.where("id = 1")).collect())) == [(1, 1, 2, 11)]
    assert V.nearest_vectors(table.where("id = 1"), table.where("id = 1")).count() == 0
    assert V.nearest_vectors(table, table.where("id > 9")).count() == 0
    assert V.nearest_vectors(table.where("id > 9"), table).count() == 0


def test_evaluation_stops_when_no_bound_can_win():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            Counted.read += len(key)
            return np.asarray(self)[key]

    rows = np.arange(10_000).reshape(-1, 1).view(Counted)
    ids, best = V.best_matches(np.array([1]), rows, np.arange(10_000), np.arange(10_000) + 0.5, 3)
    assert best.tolist() == [9999, 9998, 9997] and ids.tolist() == best.tolist() and Counted.read == V.CHUNK
