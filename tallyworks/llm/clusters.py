"""Clustering integer vectors around centroids, exactly and reproducibly.

Vectors are kept in blocks that name, for each dimension, the integers that occur in it; a
vector is a row of places in that list. A round tabulates the squared difference of every
listed integer to every centroid, so distances are table entries, gathered and summed, and no
product is computed per vector. Only the sums of each cluster leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.workspace import stage

#: Vectors in a block. Its tables have at most so many integers for each dimension and centroid.
BLOCK_ROWS = 4096
#: Up to this size, squared distances of up to 2^20 dimensions fit 64 bits.
SMALL = 1 << 20
#: Distances beyond 64 bits are not reported, so their sums stop here.
TOO_LARGE = 1 << 63

_BLOCK = "ids array<long>, listed array<long>, widths array<int>, places binary"
_SUMS = "cluster int, dimension int, total decimal(38, 0)"


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """Vectors in blocks: the integers of each dimension, end to end, and every component's place among them."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [] if batch is None else [batch]
        if not held or batch is not None and sum(b.num_rows for b in held) < BLOCK_ROWS:
            continue
        table, held = pa.Table.from_batches(held).combine_chunks(), []
        for start in range(0, table.num_rows, BLOCK_ROWS):
            part = table.slice(start, BLOCK_ROWS)
            vectors = part.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
            listed, places = zip(*(np.unique(column, return_inverse=True) for column in vectors.T))
            widths = [len(values) for values in listed]
            places = np.column_stack(places) + np.concatenate(([0], np.cumsum(widths)[:-1]))
            columns = [pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(listed)]), pa.array([widths], pa.list_(pa.int32())), pa.array([places.astype(np.uint32).tobytes()])]
            yield pa.record_batch(columns, names=[f.split()[0] for f in _BLOCK.split(", ")])


def _assigned(block: dict, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of every vector of a block, its squared distance, and the vectors.

    Large integers are tabulated as Python's own, which can't overflow.
    """
    listed, widths = np.array(block["listed"], np.int64), block["widths"]
    corners = np.array(centroids, object).reshape(len(centroids), len(widths))
    small = max(abs(int(listed.min())), abs(int(listed.max())), *map(abs, corners.ravel())) <= SMALL
    kind = np.int64 if small else object
    places = np.frombuffer(block["places"], np.uint32).reshape(-1, len(widths))
    listed = listed.astype(kind)
    best = nearest = None
    for k, corner in enumerate(corners.astype(kind)):
        table = (listed - np.repeat(corner, widths)) ** 2
        distance = table[places].sum(axis=1)
        if best is None:
            best, nearest = distance, np.zeros(len(places), np.int64)
        else:
            closer = (distance < best).astype(bool)
            best, nearest = np.where(closer, distance, best), np.where(closer, k, nearest)
    return nearest, best, listed[places]


def _summed(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[pa.RecordBatch]:
    """For every cluster of a block: the sum of each dimension; at -1 the number of vectors, at -2 the sum of distances."""
    for batch in batches:
        for block in batch.to_pylist():
            nearest, distance, vectors = _assigned(block, centroids)
            rows = []
            for k in np.unique(nearest).tolist():
                own = nearest == k
                rows += [(k, -1, int(own.sum())), (k, -2, min(TOO_LARGE, sum(distance[own].tolist()))), *((k, d, sum(column.tolist())) for d, column in enumerate(vectors[own].T))]
            clusters, dimensions, totals = zip(*rows)
            yield pa.record_batch([pa.array(clusters, pa.int32()), pa.array(dimensions, pa.int32()), pa.array(map(Decimal, totals), pa.decimal128(38, 0))], names=["cluster", "dimension", "total"])


def _labelled(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            nearest, distance, _ = _assigned(block, centroids)
            fits = [d if d < TOO_LARGE else None for d in distance.tolist()]
            yield pa.record_batch([pa.array(block["ids"], pa.int64()), pa.array(nearest, pa.int32()), pa.array(fits, pa.int64())], names=["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 0) -> DataFrame:
    """Every row of ``vectors`` (id, vector: array of integers) with its cluster.

    All vectors need the length of the first one in the order of the start; others take no
    part, nor do null vectors and those with a null component. The centroids start as the
    ``clusters`` vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order (repeated
    ids by vector). A round moves every centroid to the mean of its vectors, rounded down in
    each component; one without vectors stays. Ties go to the smaller cluster.

    Returns id, cluster, distance (squared, to the final centroid), cluster_inertia and inertia
    (sum of distances over the cluster and over all) and centroid_sha256 (of its components,
    joined by commas). All is exact; a sum that exceeds 64 bits is null. With fewer vectors than
    clusters, each starts one; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>")).where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(place, "vector").select("vector").first()
    if first is None:
        return spark.createDataFrame([], "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    rows = rows.where(F.size("vector") == len(first[0]))
    centroids = [list(r[0]) for r in rows.orderBy(place, "vector").limit(clusters).select("vector").collect()]
    blocks = stage(spark, map_batches(rows, partial(_blocks, dimensions=len(first[0])), _BLOCK), "vector-blocks")

    def sums() -> dict[tuple[int, int], int]:
        """A row for each cluster and dimension, however many vectors there are."""
        found = map_batches(blocks, partial(_summed, centroids=centroids), _SUMS).groupBy("cluster", "dimension").agg(F.expr("CAST(sum(total) AS STRING)"))
        return {(k, d): int(total) for k, d, total in found.collect()}

    now = sums()
    for _ in range(rounds):
        moved = [[now[k, d] // now[k, -1] for d in range(len(c))] if (k, -1) in now else c for k, c in enumerate(centroids)]
        if moved == centroids:  # further rounds would change nothing
            break
        centroids = moved
        now = sums()
    inertia = {k: total for (k, d), total in now.items() if d == -2}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def fitting(total: int) -> int | None:
        return total if total < TOO_LARGE else None

    known = [(k, fitting(inertia[k]), fitting(sum(inertia.values())), digests[k]) for k in inertia]
    known = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # As many rows as there are clusters.
    return map_batches(blocks, partial(_labelled, centroids=centroids), "id long, cluster int, distance long").join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
