"""What the request log says about routes, load and incidents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.measures import error_count
from tallyworks.workspace import stage

#: More different parts than this after one route are values, such as ids, and not names.
MOST_NAMES = 20

#: Requests in progress are counted in blocks of so many microseconds.
BLOCK = 60_000_000

#: About so many requests are swept by one task, each as four changes.
REQUESTS_PER_TASK = 100_000


def routes(paths: DataFrame, most_names: int = MOST_NAMES) -> DataFrame:
    """The route of every path in ``paths`` (parts: array of strings): parts and route.

    Paths form a prefix tree, merged from its root: if more than ``most_names`` different parts
    follow a route, all of them become ``{id}`` and what follows them is pooled. A branch with so
    few different endings that this can't happen again is finished at once, so there are few
    rounds, however deep single paths are.
    """
    spark = paths.sparkSession
    now = paths.select("parts").distinct().select("parts", F.lit("").alias("route"), F.col("parts").alias("rest"))
    finished = None
    while True:
        sizes = now.groupBy("route").agg(F.count_distinct("rest").alias("endings"), F.count_distinct(F.expr("get(rest, 0)")).alias("names"))
        grown = now.join(sizes, "route")
        last = F.expr(f"endings <= {most_names} OR size(rest) = 0")
        name = F.when(F.col("names") > most_names, "{id}").otherwise(F.expr("get(rest, 0)"))
        grown = stage(
            spark,
            grown.select(
                "parts",
                last.alias("done"),
                F.when(last, F.concat_ws("/", F.nullif("route", F.lit("")), "rest")).otherwise(F.concat_ws("/", F.nullif("route", F.lit("")), name)).alias("route"),
                F.expr("slice(rest, 2, greatest(size(rest) - 1, 0))").alias("rest"),
            ),
            "routes",
        )
        done = grown.where("done").select("parts", F.concat(F.lit("/"), "route").alias("route"))
        finished = done if finished is None else finished.unionByName(done)
        now = grown.where("NOT done").drop("done")
        if now.isEmpty():
            return finished


def route_stats(logs: DataFrame, most_names: int = MOST_NAMES) -> DataFrame:
    """Requests, errors, mean response time and different endpoints of each API route and method.

    An endpoint's path ends at ``?`` or ``#``; empty parts don't count, so a closing slash changes
    nothing. See :func:`routes` for how ids are folded.
    """
    parts = F.expr("filter(split(split(endpoint, '[?#]', 2)[0], '/'), x -> x <> '')")
    # Requests are added up for each endpoint first, so only different endpoints are moved.
    seen = logs.groupBy("endpoint", "method").agg(
        F.count("*").alias("requests"), error_count("status_code").alias("errors"), F.sum("response_time_seconds").alias("seconds"), F.count("response_time_seconds").alias("timed")
    )
    seen = stage(logs.sparkSession, seen.withColumn("parts", parts), "endpoints")
    grouped = seen.join(routes(seen, most_names), "parts").groupBy("route", "method")
    return grouped.agg(
        F.sum("requests").alias("request_count"),
        F.sum("errors").alias("error_count"),
        F.expr("try_divide(sum(seconds), sum(timed))").alias("avg_response_time"),
        F.count("endpoint").alias("endpoint_count"),
    )


def peak_requests(logs: DataFrame) -> DataFrame:
    """The most requests in progress at one moment, and the first such moment, per endpoint and overall.

    A request is in progress from its timestamp until its response time (in whole microseconds)
    has passed; those without a positive one take no part, and equal rows are one request. The
    row without an endpoint is for all of them together.

    Starts and ends are swept in blocks of a minute. A request is sent to the blocks it starts and
    ends in, where it counts for its endpoint and for all of them. A block passes on only its
    balance and its own peak, so even the sum over all endpoints is never in one task. Tasks get
    more numerous as the log grows, not larger.

    Of the user agent, by far the longest column, only a 64-bit hash is moved to find equal rows.
    """
    tasks = logs.count() // REQUESTS_PER_TASK + 1
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    micros = f"CAST(1000000 * CAST(CAST(timestamp - {epoch} AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS LONG)"
    # A century stands for ever.
    length = "CAST(round(1000000 * least(nanvl(response_time_seconds, 0D), 3.2e9)) AS LONG)"
    asked = logs.withColumn("user_agent", F.xxhash64("user_agent")).distinct().where("response_time_seconds IS NOT NULL")
    asked = asked.selectExpr("endpoint", f"{micros} AS at", f"{length} AS length").where("length > 0")
    asked = asked.withColumn("block", F.explode(F.expr(f"array_distinct(array(at div {BLOCK}, (at + length) div {BLOCK}))"))).repartition(tasks, "block")
    events = asked.select("endpoint", "block", F.expr("inline(array(named_struct('at', at, 'change', 1L), named_struct('at', at + length, 'change', -1L)))")).where(f"at div {BLOCK} <=> block")
    events = events.selectExpr("inline(array(named_struct('total', false, 'endpoint', endpoint), named_struct('total', true, 'endpoint', NULL)))", "block", "at", "change")
    within = Window.partitionBy("total", "endpoint", "block").orderBy("at")
    blocks = events.withColumn("level", F.sum("change").over(within)).groupBy("total", "endpoint", "block")
    blocks = blocks.agg(F.sum("change").alias("balance"), F.max(F.struct("level", F.expr("-at AS before"))).alias("peak"))
    earlier = Window.partitionBy("total", "endpoint").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    level = F.coalesce(F.sum("balance").over(earlier), F.lit(0)) + F.col("peak.level")
    peaks = blocks.select("total", "endpoint", F.struct(level.alias("level"), "peak.before").alias("peak")).groupBy("total", "endpoint").agg(F.max("peak").alias("peak"))
    return peaks.select("endpoint", F.col("peak.level").alias("peak_requests"), F.expr(f"{epoch} + make_dt_interval(0, 0, 0, CAST(-peak.before AS DECIMAL(18, 0)) / 1000000) AS peak_at"))


# Equivalent SQL (DuckDB) over a view named access_logs.
PEAK_REQUESTS_SQL = """
WITH r AS (SELECT endpoint, "timestamp" AS moment, CAST(round(response_time_seconds * 1000000) AS BIGINT) AS length
           FROM (SELECT DISTINCT * FROM access_logs) WHERE NOT isnan(response_time_seconds)),
     k AS (SELECT * FROM r WHERE length > 0 UNION ALL SELECT NULL, moment, length FROM r WHERE length > 0),
     e AS (SELECT endpoint, moment, 1 AS change FROM k UNION ALL SELECT endpoint, moment + to_microseconds(length), -1 FROM k),
     s AS (SELECT endpoint, moment, SUM(SUM(change)) OVER (PARTITION BY endpoint ORDER BY moment) AS level FROM e GROUP BY endpoint, moment)
SELECT endpoint, CAST(MAX(level) AS BIGINT) AS peak_requests, arg_max(moment, (level, -epoch_us(moment))) AS peak_at FROM s GROUP BY endpoint
"""


def unusual_error_hours(logs: DataFrame, spreads: float = 5, least_requests: int = 10, least_hours: int = 12) -> DataFrame:
    """Every endpoint's hours, and whether far more requests failed than in the day before.

    An hour is compared with the median error rate (baseline) of the endpoint's hours from 1 to 24
    hours earlier, and with their median distance from it (spread). It is unusual if its rate is
    over ``spreads`` spreads above the baseline and it has ``least_requests`` requests. With fewer
    than ``least_hours`` hours to compare there is no baseline, and nothing is unusual.
    """
    hours = logs.groupBy("endpoint", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"))
    hours = hours.agg(F.count("*").alias("request_count"), error_count("status_code").alias("errors"))
    hours = hours.selectExpr("endpoint", "hour", "request_count", "errors / request_count AS error_rate", "24 * datediff(CAST(hour AS DATE), DATE '1970-01-01') + hour(hour) AS number")
    day = Window.partitionBy("endpoint").orderBy("number").rangeBetween(-24, -1)
    median = "(array_sort({0})[(size({0}) - 1) div 2] + array_sort({0})[size({0}) div 2]) / 2"
    compared = hours.withColumn("rates", F.collect_list("error_rate").over(day)).withColumn("rates", F.expr(f"IF(size(rates) >= {least_hours}, rates, NULL)"))
    compared = compared.withColumn("baseline", F.expr(median.format("rates"))).withColumn("apart", F.expr("transform(rates, x -> abs(x - baseline))"))
    compared = compared.withColumn("spread", F.expr(median.format("apart")))
    unusual = F.expr(f"coalesce(request_count >= {least_requests} AND error_rate > baseline + {spreads} * spread + 1e-9, false)")
    return compared.select("endpoint", "hour", "request_count", "error_rate", "baseline", "spread", unusual.alias("unusual"))


# Equivalent SQL (DuckDB) over a view named access_logs.
UNUSUAL_ERROR_HOURS_SQL = """
WITH h AS (SELECT endpoint, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS request_count,
                  COUNT(*) FILTER (status_code >= 400) / COUNT(*) AS error_rate FROM access_logs GROUP BY ALL),
     c AS (SELECT *, list(error_rate) OVER (PARTITION BY endpoint ORDER BY hour RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS rates FROM h),
     b AS (SELECT *, CASE WHEN len(rates) >= 12 THEN list_median(rates) END AS baseline FROM c),
     s AS (SELECT *, CASE WHEN baseline IS NOT NULL THEN list_median(list_transform(rates, lambda x: abs(x - baseline))) END AS spread FROM b)
SELECT endpoint, hour, request_count, error_rate, baseline, spread,
       coalesce(request_count >= 10 AND error_rate > baseline + 5 * spread + 1e-9, false) AS unusual FROM s
"""

#: Endpoints that a daily summary follows. A count is then wrong by less than 0.1% of the requests.
FOLLOWED = 3000


def summarize_endpoints(logs: DataFrame, path: str) -> None:
    """Stores a summary of each date's requests at ``path``, whose size doesn't depend on their number.

    Summaries are sketches of frequent items, which can be merged; dates that are stored already
    are left alone, so a daily run adds the new ones.
    """
    days = logs.withColumn("day", F.to_date("timestamp"))
    try:
        days = days.join(logs.sparkSession.read.parquet(path).select("day"), "day", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    days.groupBy("day").agg(F.count("*").alias("requests"), F.expr(f"approx_top_k_accumulate(endpoint, {FOLLOWED}) AS summary")).write.mode("append").parquet(path)


def busiest_endpoints(summaries: DataFrame, days: tuple[int, ...] = (1, 3, 7), share: float = 0.015) -> DataFrame:
    """The endpoints with more than about ``share`` of the requests of the last so many days.

    Answered from :func:`summarize_endpoints` alone: days, endpoint and request_count, an estimate
    that is wrong by less than 0.1% of the requests.
    """
    dated = summaries.withColumn("latest", F.max("day").over(Window.partitionBy()))
    dated = dated.select("*", F.explode(F.array(*map(F.lit, days))).alias("days")).where("day > date_sub(latest, days)")
    merged = dated.groupBy("days").agg(F.sum("requests").alias("requests"), F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {FOLLOWED}), {int(1 / share) + 1}) AS found"))
    found = merged.select("days", "requests", F.inline("found"))
    return found.where(f"count > {share} * requests").select("days", F.col("item").alias("endpoint"), F.col("count").alias("request_count"))
