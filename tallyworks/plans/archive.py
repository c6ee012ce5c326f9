"""Reports over an archive of compressed log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.tables import read_csv_typed


def log_archive_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Requests per calendar hour over the CSV log files at ``path``, a file or a folder.

    Files may be compressed and lie in subfolders, and each has a header of its own. Returns
    hour, request_count (rows with a log_id), error_count (status 400 and above),
    avg_response_time and client_count (distinct addresses), by hour.
    """
    logs = read_csv_typed(spark, path, schema)
    return (
        logs.groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"))
        .agg(
            F.count("log_id").alias("request_count"),
            F.count_if(F.col("status_code") >= 400).alias("error_count"),
            F.avg("response_time_seconds").alias("avg_response_time"),
            F.count_distinct("ip_address").alias("client_count"),
        )
        .orderBy("hour")
    )


# Equivalent SQL (DuckDB) over a view named access_logs that holds the archive's rows.
LOG_ARCHIVE_REPORT_SQL = """
SELECT DATE_TRUNC('hour', "timestamp") AS hour, COUNT(log_id) AS request_count,
       COUNT(*) FILTER (status_code >= 400) AS error_count, AVG(response_time_seconds) AS avg_response_time,
       COUNT(DISTINCT ip_address) AS client_count
FROM access_logs GROUP BY 1 ORDER BY 1
"""
