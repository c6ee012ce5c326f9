"""Dealing documents into shards that all have the mixture of the whole corpus.

Within each source, documents are ranked in a seeded random order. Sorted by the fraction of
their source that comes before them, documents of all sources interleave in proportion, so any
stretch of that order has nearly the corpus' mixture; the shards are equal stretches of it.

Ranks come from range-partitioned sorts and a small table of row counts by partition, so
neither a large source nor the whole order ever meets in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import stage


def numbered(df: DataFrame, order: list[str], within: str | None = None) -> DataFrame:
    """``df`` with its rows numbered from 0 in the order of columns ``order``.

    Adds place and total, the row's number and the number of rows; with ``within``, a column
    without nulls, both count inside the groups of its values. Ties are numbered in any order, but only once.
    """
    spark = df.sparkSession
    keys = [*([within] if within else []), *order]
    part, line = f"part_{uuid.uuid4().hex}", f"line_{uuid.uuid4().hex}"
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stage(spark, placed.withColumns({part: F.spark_partition_id(), line: F.monotonically_increasing_id()}), "sorted-rows")
    group = F.col(within) if within else F.lit(0)
    counts = placed.groupBy(F.col(part).alias("at"), group.alias("owner")).agg(F.count("*").alias("n"), F.min(line).alias("first"))
    before = "sum(n) OVER (PARTITION BY owner ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    counts = counts.selectExpr("at", "owner", f"coalesce({before}, 0L) - first AS shift", "sum(n) OVER (PARTITION BY owner) AS total")
    joined = placed.join(counts, (F.col(part) == F.col("at")) & (group == F.col("owner")))
    return joined.select(*df.columns, (F.col(line) + F.col("shift")).alias("place"), F.col("total"))


def mixture_shards(docs: DataFrame, source: str, shards: int, seed: int = 17) -> DataFrame:
    """Deals all documents into ``shards`` shards whose sizes differ by one row at most.

    ``docs`` needs doc_id, text and the column named by ``source``. Returns a row for each
    document: doc_id, source, size (bytes of the text as UTF-8, plus 1), text_crc32, shard and slot (its
    place in the shard, from 0 without gaps). In each shard, the number of documents of a
    source is its share of the corpus, up to the rounding of each source's cuts.

    Documents without a source form a source of their own; a null text has size 1 and the
    checksum of an empty text. Repeated rows are dealt one by one. The same rows, shard count
    and seed give the same shards, except that equal rows may swap places.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id",
        F.col(source).cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = rows.withColumns({"stratum": F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit(""))), "deal": F.xxhash64(F.lit(seed), "doc_id", "text_crc32")})
    ranked = numbered(rows, ["deal", "doc_id"], within="stratum")
    # Half a rank more keeps sources of one document from all standing first.
    ranked = ranked.withColumn("fraction", F.expr("(place + 0.5D) / total")).drop("place", "total")
    mixed = numbered(ranked, ["fraction", "deal", "doc_id"])
    # Shard s starts at the first place p with p * shards >= s * total.
    shard = F.expr(f"CAST(place * {shards} div total AS INT)")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return mixed.withColumn("shard", shard).withColumn("slot", F.col("place") - start).select("doc_id", "source", "size", "text_crc32", "shard", "slot")
