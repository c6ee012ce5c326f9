"""Reports that join browsing and buying, and visits rebuilt from raw requests.

Running values over a user's or client's rows are computed day by day: a window inside each
(key, day), and one over the key's few days to carry a value into the next. A very busy key is
so spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP = "INTERVAL 30 MINUTES"

#: So many events are put in order by one task.
ROWS_PER_TASK = 500_000


def customer_activity(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user_id in either table: session_count, total_page_views, purchase_count,
    total_sales (null without amounts), first_seen and last_seen.

    Both tables are stacked and folded once, so neither multiplies the other's rows.
    """
    none = F.lit(None)
    browsing = sessions.select("user_id", "timestamp", F.lit(1).alias("s"), F.col("page_views").cast("long").alias("v"), F.lit(0).alias("p"), none.cast("double").alias("amount"))
    buying = transactions.select("user_id", "timestamp", F.lit(0).alias("s"), F.lit(0).cast("long").alias("v"), F.lit(1).alias("p"), F.col("total_amount").alias("amount"))
    return (
        browsing.unionByName(buying)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.sum("s").cast("long").alias("session_count"),
            F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("total_page_views"),
            F.sum("p").cast("long").alias("purchase_count"),
            F.sum("amount").alias("total_sales"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def carried_forward(rows: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """``rows`` with ``value`` replaced by its last non-null value so far in each ``key``.

    ``rows`` has a column day, a date that never falls as ``order`` (a list of SQL sort terms)
    rises. The last value of each day is carried over the later days of its key.
    """
    within = f"last_value({value}) IGNORE NULLS OVER (PARTITION BY {key}, day ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    last = f"max_by({value}, IF({value} IS NULL, NULL, struct({order}))) AS day_last"
    days = rows.groupBy(key, "day").agg(F.expr(last))
    before = f"last_value(day_last) IGNORE NULLS OVER (PARTITION BY {key} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    days = days.select(key, "day", F.expr(before).alias("carried"))
    return rows.withColumn("within", F.expr(within)).join(days, [key, "day"]).withColumn(value, F.coalesce("within", "carried")).drop("within", "carried")


def purchase_attribution(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Purchases and sales by the device and browser of the buyer's latest session at or
    before the purchase: attributed, device_type, browser, purchase_count, total_sales.

    Of sessions at one time the highest session_id counts, then the first device_type, then
    the first browser, nulls last. Purchases without such a session form one row.

    A user's day is folded to a row for each device and browser before the days are put in
    order. Tasks get more numerous as the tables grow, not larger.
    """
    tasks = (transactions.count() + sessions.count()) // ROWS_PER_TASK + 1
    opened = sessions.where("user_id IS NOT NULL AND timestamp IS NOT NULL").selectExpr("user_id", "timestamp", "0 AS buys", "session_id", "struct(device_type, browser) AS session")
    bought = transactions.where("user_id IS NOT NULL").selectExpr("user_id", "timestamp", "1 AS buys", "total_amount")
    events = bought.unionByName(opened, allowMissingColumns=True).withColumn("day", F.to_date("timestamp")).repartition(tasks, "user_id", "day")
    # At one time the best session comes last, and purchases after it.
    order = "timestamp, buys, session_id, session.device_type DESC NULLS FIRST, session.browser DESC NULLS FIRST"
    within = f"OVER (PARTITION BY user_id, day ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    events = events.selectExpr("user_id", "day", "buys", "total_amount", f"last_value(session) IGNORE NULLS {within} AS session", f"row_number() {within} AS place")
    days = events.groupBy("user_id", "day", "session").agg(F.max("place").alias("place"), F.sum("buys").alias("purchases"), F.sum("total_amount").alias("sales"))
    latest = "last_value(session) IGNORE NULLS OVER (PARTITION BY user_id ORDER BY day, place ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session"
    linked = days.repartition(tasks, "user_id").selectExpr(latest, "purchases", "sales").where("purchases > 0")
    unknown = transactions.where("user_id IS NULL").agg(F.count("*").alias("purchases"), F.sum("total_amount").alias("sales")).where("purchases > 0")
    return linked.unionByName(unknown, allowMissingColumns=True).groupBy(F.col("session").isNotNull().alias("attributed"), "session.device_type", "session.browser").agg(
        F.sum("purchases").alias("purchase_count"), F.sum("sales").alias("total_sales")
    )


def products_bought_together(transactions: DataFrame) -> DataFrame:
    """Pairs of products that one user buys on one day: product_a < product_b, basket_count
    and lift (how much more often than if products were bought independently).

    Returns (negative quantities) and rows without a user are left out. A basket holds each
    product once, so it is never larger than the catalogue.
    """
    lines = transactions.where("user_id IS NOT NULL AND coalesce(quantity, 0) >= 0")
    baskets = lines.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    pairs = baskets.where("size(products) > 1").select(
        F.explode(F.expr("flatten(transform(products, (a, i) -> transform(slice(products, i + 2, size(products)), b -> struct(a AS product_a, b AS product_b))))")).alias("pair")
    )
    counted = pairs.groupBy("pair.product_a", "pair.product_b").agg(F.count("*").alias("basket_count"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    total = baskets.agg(F.count("*")).scalar()
    first, second = (single.select(F.col("product").alias(f"product_{k}"), F.col("baskets").alias(f"baskets_{k}")) for k in "ab")
    joined = counted.join(first, "product_a").join(second, "product_b")
    lift = F.col("basket_count").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return joined.select("product_a", "product_b", "basket_count", lift.alias("lift"))


def log_visits(logs: DataFrame) -> DataFrame:
    """Visits of each client: its requests without a pause of more than 30 minutes.

    Returns ip_address, visit_start, visit_end, duration_seconds, request_count, error_count
    (status 400 and above) and endpoint_count (distinct).

    Requests are moved once, to the task of their client's day. Only days with a request within
    30 minutes of midnight are then put together with those beside them.
    """
    hits = logs.selectExpr("ip_address AS client", "to_date(timestamp) AS day", "timestamp", "endpoint", "status_code >= 400 AS failed")
    hits = hits.where("client IS NOT NULL AND day IS NOT NULL").repartition("client", "day")
    in_day = Window.partitionBy("client", "day").orderBy("timestamp")
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hits = hits.withColumns({"previous": F.lag("timestamp").over(in_day), "first": F.min("timestamp").over(whole_day), "last": F.max("timestamp").over(whole_day)})
    opened = F.expr(f"IF(timestamp <= previous + {VISIT_GAP}, NULL, timestamp)")
    hits = hits.withColumn("opened", opened).withColumn("visit_start", F.last("opened", ignorenulls=True).over(in_day))

    # A day without a request near midnight has only visits of its own.
    near = f"(first < CAST(day AS TIMESTAMP_NTZ) + {VISIT_GAP} OR last >= CAST(date_add(day, 1) AS TIMESTAMP_NTZ) - {VISIT_GAP})"
    days = hits.where(near).groupBy("client", "day", "first", "last").agg(F.max("visit_start").alias("latest"))
    by_day = Window.partitionBy("client").orderBy("day")
    days = days.withColumn("day_before", F.lag("last").over(by_day)).withColumn("goes_on", F.expr(f"coalesce(first <= day_before + {VISIT_GAP}, false)"))
    # The visit that a day ends with began on an earlier one if it is the day's only visit and goes on from there.
    days = days.withColumn("began", F.lag(F.expr("IF(goes_on AND latest = first, NULL, latest)")).over(by_day))
    carried = carried_forward(days, "client", "began", "day").where("goes_on").select("client", "day", "began")
    linked = hits.where(near).join(carried, ["client", "day"], "left").withColumn("visit_start", F.expr("IF(visit_start = first, coalesce(began, visit_start), visit_start)"))

    totals = (
        F.max("timestamp").alias("visit_end"),
        F.expr("unix_timestamp(max(timestamp)) - unix_timestamp(visit_start) AS duration_seconds"),
        F.count("*").alias("request_count"),
        F.count_if("failed").alias("error_count"),
        F.count_distinct("endpoint").alias("endpoint_count"),
    )
    within = hits.where(f"NOT {near}").groupBy("client", "day", "visit_start").agg(*totals).drop("day")
    return within.unionByName(linked.groupBy("client", "visit_start").agg(*totals)).withColumnRenamed("client", "ip_address")


# Equivalent SQL (DuckDB) for the reports above.
CUSTOMER_ACTIVITY_SQL = """
WITH s AS (SELECT user_id, COUNT(*) n, SUM(page_views) v, MIN("timestamp") a, MAX("timestamp") z
           FROM user_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
     p AS (SELECT user_id, COUNT(*) n, SUM(total_amount) t, MIN("timestamp") a, MAX("timestamp") z
           FROM shop_transactions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, COALESCE(s.n, 0) AS session_count, CAST(COALESCE(s.v, 0) AS BIGINT) AS total_page_views,
       COALESCE(p.n, 0) AS purchase_count, p.t AS total_sales,
       LEAST(s.a, p.a) AS first_seen, GREATEST(s.z, p.z) AS last_seen
FROM s FULL JOIN p USING (user_id)
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, "timestamp" ORDER BY session_id DESC,
                    device_type NULLS LAST, browser NULLS LAST) AS place
           FROM user_sessions WHERE user_id IS NOT NULL),
     j AS (SELECT p.total_amount, s.user_id IS NOT NULL AS attributed, s.device_type, s.browser
           FROM shop_transactions p ASOF LEFT JOIN (SELECT * FROM s WHERE place = 1) s
             ON p.user_id = s.user_id AND p."timestamp" >= s."timestamp")
SELECT attributed, device_type, browser, COUNT(*) AS purchase_count, SUM(total_amount) AS total_sales
FROM j GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS d, product_id FROM shop_transactions
           WHERE user_id IS NOT NULL AND COALESCE(quantity, 0) >= 0),
     n AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
     t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS basket_count
           FROM b x JOIN b y ON x.user_id = y.user_id AND x.d = y.d AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, basket_count,
       basket_count * (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, d FROM b)) / (CAST(p.c AS DOUBLE) * q.c) AS lift
FROM t JOIN n p ON p.product_id = product_a JOIN n q ON q.product_id = product_b
"""

LOG_VISITS_SQL = """
WITH g AS (SELECT *, CASE WHEN "timestamp" <= LAG("timestamp") OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM access_logs WINDOW w AS (PARTITION BY ip_address ORDER BY "timestamp")),
     v AS (SELECT *, SUM(opens) OVER (PARTITION BY ip_address ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip_address, MIN("timestamp") AS visit_start, MAX("timestamp") AS visit_end,
       DATE_DIFF('second', MIN("timestamp"), MAX("timestamp")) AS duration_seconds, COUNT(*) AS request_count,
       COUNT(*) FILTER (status_code >= 400) AS error_count, COUNT(DISTINCT endpoint) AS endpoint_count
FROM v GROUP BY ip_address, visit
"""
