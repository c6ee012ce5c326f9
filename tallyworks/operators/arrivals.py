"""Late arrivals: rows that arrive after rows with a later event time.

A row is late when its timestamp is earlier than the latest timestamp of the rows that
arrived before it; its lateness is that difference. The running maximum over arrival order
is computed in blocks of BLOCK_ROWS consecutive rows of a file: a running maximum inside each
block, and one over the blocks' own maxima, of which even a very large table has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def late_rows(df: DataFrame, ts: str = "timestamp", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``latest_before`` (the latest timestamp among earlier arrivals) and
    ``late_seconds`` (how far the row's timestamp is behind it; 0 when not late).

    ``df`` has the columns file and row: rows arrived in their order. Rows with a null
    timestamp neither raise the running maximum nor count as late.
    """
    rows = df.withColumn("_block", F.expr(f"row div {block_rows}"))
    blocks = rows.groupBy("file", "_block").agg(F.max(ts).alias("_block_max"))
    earlier = Window.orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("file", "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    within = F.max(ts).over(Window.partitionBy("file", "_block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    latest = F.greatest(F.col("_before_block"), F.col("_within"))
    behind = F.unix_timestamp(latest) - F.unix_timestamp(F.col(ts))
    return (
        rows.withColumn("_within", within)
        .join(prefix, ["file", "_block"])
        .withColumn("latest_before", latest)
        .withColumn("late_seconds", F.when(behind > 0, behind).otherwise(F.lit(0)).cast("long"))
        .drop("_block", "_within", "_before_block")
    )


def late_arrivals(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Per calendar day of the event time: row_count, late_count (rows that arrived after
    a row with a later timestamp) and max_late_seconds, by day."""
    return (
        late_rows(df, ts)
        .groupBy(F.to_date(ts).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("late_seconds") > 0).alias("late_count"),
            F.max("late_seconds").alias("max_late_seconds"),
        )
        .orderBy(F.asc_nulls_first("day"))
    )
