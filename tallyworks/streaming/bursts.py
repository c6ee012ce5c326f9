"""Bursts of failing requests, kept current while the log streams in.

Two streams follow each other. The first keeps every different failing request once. The second
groups them into session windows: Spark keeps each client's windows as state and merges them when
a late request falls between two. As any request may be late, no window is ever closed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.measures import is_error
from tallyworks.streaming.reports import event_time, file_stream, log_stream_dedup

#: Ten minutes, and less than a second more: a pause of exactly ten minutes doesn't end a burst.
PAUSE = "10 minutes 500 milliseconds"


def error_bursts(errors: DataFrame, least: int = 3, pause: str = PAUSE) -> DataFrame:
    """Runs of at least ``least`` errors of one client without a pause, over a stream or a table of different errors."""
    runs = errors.groupBy("ip_address", F.session_window(event_time("timestamp"), pause))
    runs = runs.agg(
        F.min("timestamp").alias("burst_start"),
        F.max("timestamp").alias("burst_end"),
        F.count("*").alias("error_count"),
        F.size(F.collect_set("endpoint")).cast("long").alias("endpoint_count"),
    )
    return runs.where(F.col("error_count") >= least).drop("session_window")


def error_bursts_stream(spark: SparkSession, logs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """All bursts of failing requests so far: ip_address, burst_start, burst_end, error_count, endpoint_count.

    Takes what has arrived and stops. Called again with the same folders, it goes on from there.
    Equal rows are one request.
    """
    log_stream_dedup(spark, logs.where(is_error()), f"{out}/errors", f"{checkpoint}/errors")
    found = error_bursts(file_stream(spark, f"{out}/errors", logs.schema))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/bursts/batch_id={batch_id}")

    writer = found.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", f"{checkpoint}/bursts")
    writer.trigger(availableNow=True).start().awaitTermination()
    try:
        every = spark.read.parquet(f"{out}/bursts")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # no error has arrived yet
            raise
        return spark.createDataFrame([], found.schema)
    # Every batch has all bursts, so the last one counts.
    return every.join(every.agg(F.max("batch_id").alias("batch_id")), "batch_id").drop("batch_id")


# Equivalent SQL (DuckDB) over a view named access_logs.
ERROR_BURSTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM access_logs WHERE status_code >= 400),
     g AS (SELECT *, CASE WHEN "timestamp" <= LAG("timestamp") OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
           FROM e WINDOW w AS (PARTITION BY ip_address ORDER BY "timestamp")),
     b AS (SELECT *, SUM(opens) OVER (PARTITION BY ip_address ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS burst FROM g)
SELECT ip_address, MIN("timestamp") AS burst_start, MAX("timestamp") AS burst_end, COUNT(*) AS error_count, COUNT(DISTINCT endpoint) AS endpoint_count
FROM b GROUP BY ip_address, burst HAVING COUNT(*) >= 3
"""
