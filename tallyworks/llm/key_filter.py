"""A bit filter of keys that costs a bounded amount of memory, to spare large rows a shuffle.

Rows that the filter marks may have one of its keys, all others certainly have none. So only
marked rows need to meet the keys in a join, or an occasional wrong mark does no harm at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and 64-bit numbers at most. Beyond, the filter marks more rows than it should.
BITS_EACH, MOST_NUMBERS = 32, 1 << 20


def key_bits(keys: DataFrame) -> Column:
    """The column ``key`` (long) of ``keys`` as a bit filter: one array for all rows, for :func:`marked`."""
    spark = keys.sparkSession
    numbers = min(MOST_NUMBERS, 1 << max(6, (keys.count() * BITS_EACH // 64).bit_length()))
    spots = keys.select(F.expr(f"pmod(key, {numbers * 64}L) AS spot"))
    filled = spots.groupBy(F.expr("spot div 64").alias("id")).agg(F.expr("bit_or(shiftleft(1L, CAST(spot % 64 AS INT))) AS bits"))
    every = spark.range(numbers).join(filled, "id", "left")
    return every.agg(F.expr("transform(array_sort(collect_list(struct(id, coalesce(bits, 0L) AS bits))), x -> x.bits)")).scalar()


def marked(key: str, bits: str) -> str:
    """SQL for whether the filter in column ``bits`` may have ``key``."""
    spot = f"pmod({key}, 64L * size({bits}))"
    return f"(getbit({bits}[CAST({spot} div 64 AS INT)], CAST({spot} % 64 AS INT)) = 1)"
