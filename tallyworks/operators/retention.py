"""How many users come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_retention(sessions: DataFrame) -> DataFrame:
    """Users who first came in a week (cohort_week, its Monday) and how many of them came in each week since.

    A user is a set of weeks, built before and merged after the shuffle, so users with very many
    sessions cost no more than others. Sessions without a user don't count.
    """
    week = F.to_date(F.date_trunc("week", "timestamp"))
    users = sessions.where("user_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    came = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = came.groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT)").alias("weeks_later")).agg(F.count("*").alias("active_users"))
    cohorts = counts.where("weeks_later = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    joined = counts.join(cohorts, "cohort_week").select("cohort_week", "weeks_later", "cohort_users", "active_users", F.expr("active_users / cohort_users").alias("retention"))
    return joined.orderBy("cohort_week", "weeks_later")


# Equivalent SQL (DuckDB) over a view named user_sessions.
USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM user_sessions WHERE user_id IS NOT NULL),
     c AS (SELECT *, MIN(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
     n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, COUNT(*) AS active_users FROM c GROUP BY ALL)
SELECT cohort_week, weeks_later, MAX(active_users) FILTER (weeks_later = 0) OVER (PARTITION BY cohort_week) AS cohort_users, active_users,
       active_users / MAX(active_users) FILTER (weeks_later = 0) OVER (PARTITION BY cohort_week) AS retention
FROM n ORDER BY cohort_week, weeks_later
"""
