"""Web API log reports: per hour of day, per endpoint, totals and latency percentiles.

Errors are status 400 and above; successes are exactly 200 (201 and null are neither).
The hour is the hour of day of the timestamp as written, so different dates share a bucket
and hours without rows are absent. Endpoints and methods compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.measures import error_count, hour_of_day, mean, ratio, success_count
from tallyworks.operators.together import aggregate_together, report_of

# Accuracy of the percentile sketch: rank error at most n / accuracy per group.
PERCENTILE_ACCURACY = 10_000


def hourly_stats_unordered(logs: DataFrame, with_rows: bool = False) -> DataFrame:
    """Per hour of day: request_count, error_count, avg_response_time, success_count and
    error_rate = error_count / request_count (null if there are no requests).

    ``with_rows`` adds ``rows``, the count of all rows of the hour, for totals.
    """
    measures = [
        F.count("log_id").alias("request_count"),
        error_count().alias("error_count"),
        mean("response_time_seconds").alias("avg_response_time"),
        success_count().alias("success_count"),
    ]
    if with_rows:
        measures.append(F.count(F.lit(1)).alias("rows"))
    return (
        logs.groupBy(hour_of_day("timestamp").alias("hour"))
        .agg(*measures)
        .withColumn("error_rate", ratio("error_count", "request_count"))
    )


# The hourly and endpoint reports of the log job, computed together.
JOB_GROUPINGS = {"hourly_stats": ["hour"], "endpoint_stats": ["endpoint", "method"]}


def job_aggregate(logs: DataFrame) -> DataFrame:
    """The hourly (with a count of all rows) and per-endpoint aggregates in one
    aggregation."""
    return aggregate_together(
        logs.withColumn("hour", hour_of_day("timestamp")),
        JOB_GROUPINGS,
        [
            F.count("log_id").alias("request_count"),
            error_count().alias("error_count"),
            mean("response_time_seconds").alias("avg_response_time"),
            success_count().alias("success_count"),
            F.count(F.lit(1)).alias("rows"),
        ],
    )


def job_reports(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(unordered hourly report with ``rows``, unordered endpoint report) from
    :func:`job_aggregate`'s result."""
    hourly = report_of(
        combined,
        JOB_GROUPINGS,
        "hourly_stats",
        ["request_count", "error_count", "avg_response_time", "success_count", "rows"],
    ).withColumn("error_rate", ratio("error_count", "request_count"))
    endpoint = report_of(
        combined, JOB_GROUPINGS, "endpoint_stats", ["request_count", "avg_response_time", "error_count"]
    )
    return hourly, endpoint


def order_endpoint_report(report: DataFrame) -> DataFrame:
    return report.orderBy(
        F.desc_nulls_last("request_count"), F.asc_nulls_first("endpoint"), F.asc_nulls_first("method")
    )


def hourly_stats(logs: DataFrame) -> DataFrame:
    """The hourly report of the batch job, ordered by hour (a null hour first)."""
    return hourly_stats_unordered(logs).orderBy(F.asc_nulls_first("hour"))


def hourly_summary(logs: DataFrame) -> DataFrame:
    """Per hour of day: request_count, error_count and avg_response_time, unordered."""
    return logs.groupBy(hour_of_day("timestamp").alias("hour")).agg(
        F.count("log_id").alias("request_count"),
        error_count().alias("error_count"),
        mean("response_time_seconds").alias("avg_response_time"),
    )


def endpoint_stats_unordered(logs: DataFrame) -> DataFrame:
    """Per (endpoint, method): request_count, avg_response_time and error_count."""
    return logs.groupBy("endpoint", "method").agg(
        F.count("log_id").alias("request_count"),
        mean("response_time_seconds").alias("avg_response_time"),
        error_count().alias("error_count"),
    )


def endpoint_stats(logs: DataFrame) -> DataFrame:
    """Busiest (endpoint, method) pairs first, ties by endpoint then method."""
    return endpoint_stats_unordered(logs).orderBy(
        F.desc_nulls_last("request_count"), F.asc_nulls_first("endpoint"), F.asc_nulls_first("method")
    )


def log_totals(logs: DataFrame) -> DataFrame:
    """One row: total_requests (all rows) and avg_error_rate, the unweighted mean of the
    hourly error rates (every hour weighs the same, whatever its traffic).

    Two aggregations: rows fold into at most 24 hourly groups, then into one row. The
    hourly report is used unsorted, so no range shuffle is planned for it.
    """
    hourly = logs.groupBy(hour_of_day("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("log_id").alias("request_count"),
        error_count().alias("error_count"),
    )
    return hourly.agg(
        F.sum("rows").cast("long").alias("total_requests"),
        F.avg(ratio("error_count", "request_count")).alias("avg_error_rate"),
    ).select(F.coalesce("total_requests", F.lit(0).cast("long")).alias("total_requests"), "avg_error_rate")


def hourly_endpoint_errors(logs: DataFrame) -> DataFrame:
    """Per (hour of day, endpoint): request_count, error_count and error_rate, to find
    failing endpoints by time. Ordered by hour, then endpoint."""
    return (
        logs.groupBy(hour_of_day("timestamp").alias("hour"), "endpoint")
        .agg(F.count("log_id").alias("request_count"), error_count().alias("error_count"))
        .withColumn("error_rate", ratio("error_count", "request_count"))
        .orderBy(F.asc_nulls_first("hour"), F.asc_nulls_first("endpoint"))
    )


def approx_response_percentiles(logs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per hour of day: approximate median, 95th and 99th percentile response times.

    ``percentile_approx`` keeps a bounded quantile sketch per group and task, so a busy
    hour costs no more memory than a quiet one. Each result is a value from the data.
    """
    pct = F.percentile_approx("response_time_seconds", [0.5, 0.95, 0.99], accuracy)
    return (
        logs.filter(F.col("response_time_seconds").isNotNull())
        .groupBy(hour_of_day("timestamp").alias("hour"))
        .agg(pct.alias("p"))
        .select(
            "hour",
            F.col("p")[0].alias("p50"),
            F.col("p")[1].alias("p95"),
            F.col("p")[2].alias("p99"),
        )
        .orderBy(F.asc_nulls_first("hour"))
    )


# Status classes counted per hour, in column order.
STATUS_CLASSES = ["2xx", "3xx", "4xx", "5xx", "other"]


def status_classes_by_hour(logs: DataFrame) -> DataFrame:
    """Per hour of day: requests in each status class (2xx, 3xx, 4xx, 5xx, and 'other' for
    a missing or unusual status), as one column per class.

    ``pivot`` with the classes listed up front plans one aggregation with a map-side step
    and no pass to discover the classes.
    """
    status = F.col("status_code")
    klass = (
        F.when(status.between(200, 299), "2xx")
        .when(status.between(300, 399), "3xx")
        .when(status.between(400, 499), "4xx")
        .when(status.between(500, 599), "5xx")
        .otherwise("other")
    )
    return (
        logs.withColumn("status_class", klass)
        .groupBy(hour_of_day("timestamp").alias("hour"))
        .pivot("status_class", STATUS_CLASSES)
        .agg(F.count(F.lit(1)))
        .na.fill(0, STATUS_CLASSES)
        .orderBy(F.asc_nulls_first("hour"))
    )


# Equivalent SQL (DuckDB) over a view named access_logs.
HOURLY_STATS_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour,
       COUNT(log_id) AS request_count,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       AVG(response_time_seconds) AS avg_response_time,
       CAST(COUNT(*) FILTER (WHERE status_code = 200) AS BIGINT) AS success_count,
       CASE WHEN COUNT(log_id) <> 0 THEN
         CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / COUNT(log_id) END AS error_rate
FROM access_logs
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""

HOURLY_SUMMARY_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour,
       COUNT(log_id) AS request_count,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       AVG(response_time_seconds) AS avg_response_time
FROM access_logs
GROUP BY 1
"""

ENDPOINT_STATS_SQL = """
SELECT endpoint, method, COUNT(log_id) AS request_count,
       AVG(response_time_seconds) AS avg_response_time,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count
FROM access_logs
GROUP BY endpoint, method
ORDER BY request_count DESC, endpoint NULLS FIRST, method NULLS FIRST
"""

LOG_TOTALS_SQL = """
WITH h AS (
  SELECT hour(timestamp) AS hour, COUNT(*) AS n, COUNT(log_id) AS requests,
         COUNT(*) FILTER (WHERE status_code >= 400) AS errors
  FROM access_logs GROUP BY 1
)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_requests,
       AVG(CASE WHEN requests <> 0 THEN CAST(errors AS DOUBLE) / requests END) AS avg_error_rate
FROM h
"""

HOURLY_ENDPOINT_ERRORS_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, endpoint,
       COUNT(log_id) AS request_count,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS error_count,
       CASE WHEN COUNT(log_id) <> 0 THEN
         CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS DOUBLE) / COUNT(log_id) END AS error_rate
FROM access_logs
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

DISTINCT_LOGS_SQL = """
SELECT DISTINCT log_id, timestamp, endpoint, method, status_code, response_time_seconds,
       user_agent, ip_address
FROM access_logs
"""

STATUS_CLASSES_BY_HOUR_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour,
       COUNT(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS "2xx",
       COUNT(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS "3xx",
       COUNT(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS "4xx",
       COUNT(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS "5xx",
       COUNT(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS other
FROM access_logs GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
