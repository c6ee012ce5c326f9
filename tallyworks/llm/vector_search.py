"""Exact top-k search by inner product over integer vectors.

Every vector's distances to a set of pivots are computed once. For a query and a candidate,
the largest difference of their distances to a pivot is a lower bound of the distance between
them, so it gives an upper bound of their inner product. Candidates are evaluated from the
highest bound down, until the next bound is below the k-th best score found: the rest can't
get in, so the result is exact.

Vectors are packed in blocks of fixed size, and each block of queries meets each block of
candidates in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.workspace import stage

PIVOTS = 32
BLOCK_ROWS = 4096
CHUNK = 256
#: Scores beyond this count as it, so that they fit 64 bits.
MOST = (1 << 63) - 1

_BLOCK = "block long, ids binary, vectors binary, width int, distances binary"


def _packed(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of at most BLOCK_ROWS vectors with their distances to the pivots."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [] if batch is None else [batch]
        if not held or batch is not None and sum(b.num_rows for b in held) < BLOCK_ROWS:
            continue
        table, held = pa.Table.from_batches(held), []
        for start in range(0, table.num_rows, BLOCK_ROWS):
            part = table.slice(start, BLOCK_ROWS)
            rows = part.column("vector").to_pylist()
            width = max(map(len, rows))
            vectors = np.zeros((len(rows), width), np.int64)
            for k, row in enumerate(rows):
                vectors[k, : len(row)] = row
            ids = part.column("id").to_numpy().astype(np.int64)
            values = [pa.array([int(ids.min())]), *(pa.array([x.tobytes()]) for x in (ids, vectors)), pa.array([width], pa.int32())]
            yield pa.record_batch([*values, pa.array([_distances(vectors, pivots).tobytes()])], names=[f.split()[0] for f in _BLOCK.split(", ")])


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(vectors.shape[1], pivots.shape[1])
    x, p = (np.pad(v.astype(float), ((0, 0), (0, width - v.shape[1]))) for v in (vectors, pivots))
    return np.column_stack([np.sqrt(((x - row) ** 2).sum(axis=1)) for row in p]) if len(p) else np.zeros((len(x), 0))


def best_matches(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest inner product with ``query``, ties to smaller ids.

    ``bounds`` are upper bounds of the products. Rows are evaluated in order of their bounds
    and only as far as a bound reaches the k-th best product.
    """
    order = np.argsort(-bounds, kind="stable")
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(order), CHUNK):
        now = order[start : start + CHUNK]
        if len(best) == k and bounds[now[0]] < best[-1]:
            break
        scores = rows[now] @ query
        if scores.dtype == object:
            scores = np.array([max(-MOST, min(MOST, s)) for s in scores], np.int64)
        best_ids, best = np.concatenate((best_ids, ids[now])), np.concatenate((best, scores))
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            ids, vectors, distances = _unpacked(pair, "")
            query_ids, queries, query_distances = _unpacked(pair, "query_")
            width = min(vectors.shape[1], queries.shape[1])  # what is missing counts as zero
            norms, query_norms = ((v.astype(float) ** 2).sum(axis=1) for v in (vectors, queries))
            vectors, queries = np.ascontiguousarray(vectors[:, :width]), queries[:, :width]
            if norms.max() * query_norms.max() < 2.0**104:  # products and sums are exact as doubles
                vectors, queries = vectors.astype(float), queries.astype(float)
            elif norms.max() * query_norms.max() >= 2.0**124:  # 64 bits may not do
                vectors, queries = vectors.astype(object), queries.astype(object)
            found = []
            for query_id, query, square, far in zip(query_ids, queries, query_norms, query_distances):
                apart = np.zeros(len(ids))
                for column, distance in zip(distances.T, far):
                    np.maximum(apart, np.abs(column - distance), out=apart)
                bounds = (norms + square - apart**2) / 2
                bounds += 1 + 1e-9 * (norms + square)  # more than rounding can take away
                bounds[ids == query_id] = -np.inf
                others = np.count_nonzero(ids != query_id)
                near, scores = best_matches(query, vectors, ids, bounds, k + len(ids) - others)
                found += [(query_id, i, int(s)) for i, s in zip(near, scores) if i != query_id][:k]
            columns = zip(*found) if found else ((), (), ())
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])


def _unpacked(pair: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(pair[f"{side}ids"], np.int64)
    return ids, np.frombuffer(pair[f"{side}vectors"], np.int64).reshape(len(ids), pair[f"{side}width"]), np.frombuffer(pair[f"{side}distances"], float).reshape(len(ids), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query.

    Both tables have id (integer) and vector (array of integers); other columns are ignored.
    Returns query_id, rank (from 1), id and score. A row with the query's own id is no
    candidate. Ties go to smaller ids; of repeated rows with one id each takes a rank.

    Rows with a null id, a null vector or a null component take no part. Shorter vectors count as
    filled up with zeros. Scores are exact; those beyond 64 bits count as 2^63 - 1 (or its
    negative). A query with fewer candidates gets them all, one with none no row.
    """
    spark = vectors.sparkSession
    fit = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    rows, asked = (t.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>")).where(fit) for t in (vectors, queries))
    chosen = [r[0] for r in rows.orderBy(F.xxhash64("vector"), "id").limit(pivots).select("vector").collect()]
    width = max(map(len, chosen), default=1)
    corners = np.array([[*v, *[0] * (width - len(v))] for v in chosen], np.int64).reshape(len(chosen), width)
    packed = partial(_packed, pivots=corners)
    blocks = stage(spark, map_batches(rows, packed, _BLOCK), "vector-blocks")
    asked = map_batches(asked.coalesce(max(1, -(-asked.count() // BLOCK_ROWS))), packed, _BLOCK)
    asked = stage(spark, asked.withColumn("number", F.monotonically_increasing_id()), "query-blocks")
    numbers = [r[0] for r in asked.select("number").collect()]
    pairs = blocks.withColumn("number", F.explode(F.array(*map(F.lit, numbers)).cast("array<bigint>"))).join(
        asked.select("number", *(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "width", "distances"))), "number"
    )
    spread = pairs.drop("block").repartition(max(1, blocks.count() * len(numbers)))
    found = map_batches(spread, partial(_searched, k=k), "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
