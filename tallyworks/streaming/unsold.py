"""Browsing sessions that no purchase follows within a day, from two streams.

Whether a purchase follows needs two facts only: the user's last purchase on the day of the session,
and the first on the next day. The purchase stream keeps these for each user and day, so a
purchase counts whenever it arrives, and state doesn't grow with the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.streaming.reports import latest_groups, log_stream_dedup, run_grouped_stream


def purchase_days(purchases: DataFrame) -> DataFrame:
    """First and last purchase of each user and day, without returns, over a stream or a table."""
    rows = purchases.where("user_id IS NOT NULL AND coalesce(quantity, 0) >= 0")
    return rows.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def unsold_sessions(sessions: DataFrame, days: DataFrame, complete: bool = False) -> DataFrame:
    """The ``sessions`` that no purchase of the same user follows within 24 hours, by the ``days`` of :func:`purchase_days`.

    A session is returned once both tables reach beyond its 24 hours. With ``complete``, nothing
    more will come, and the latest sessions are returned too.
    """
    following = days.select("user_id", "day", "last", F.lit(None).cast("timestamp_ntz").alias("next")).unionByName(
        days.select("user_id", F.date_sub("day", 1).alias("day"), F.lit(None).cast("timestamp_ntz").alias("last"), F.col("first").alias("next"))
    )
    following = following.groupBy("user_id", "day").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    judged = sessions.withColumn("day", F.to_date("timestamp")).join(following, ["user_id", "day"], "left")
    unsold = judged.where("NOT coalesce(last >= timestamp, false) AND NOT coalesce(next <= timestamp + INTERVAL 24 HOURS, false)")
    if not complete:
        for newest in (sessions.agg(F.max("timestamp")), days.agg(F.max("last"))):
            unsold = unsold.where(F.expr("timestamp + INTERVAL 24 HOURS") < newest.scalar())
    return unsold.select(sessions.columns)


def unsold_sessions_stream(spark: SparkSession, sessions: DataFrame, purchases: DataFrame, out: str, checkpoint: str, complete: bool = False) -> DataFrame:
    """Unsold sessions so far: session_id, user_id, timestamp, device_type. Equal rows are one session.

    Takes what has arrived in both streams and stops. Called again with the same folders, it goes
    on from there. See :func:`unsold_sessions` for ``complete``.
    """
    seen = sessions.where("user_id IS NOT NULL").select("session_id", "user_id", "timestamp", "device_type")
    kept = log_stream_dedup(spark, seen, f"{out}/sessions", f"{checkpoint}/sessions")
    bought = purchase_days(purchases)
    run_grouped_stream(bought, f"{out}/purchases", f"{checkpoint}/purchases")
    return unsold_sessions(kept, latest_groups(spark, f"{out}/purchases", ["user_id", "day"], bought.schema), complete)


# Equivalent SQL (DuckDB) over views named user_sessions and shop_transactions.
UNSOLD_SESSIONS_SQL = """
SELECT DISTINCT session_id, user_id, "timestamp", device_type FROM user_sessions s
WHERE user_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM shop_transactions p WHERE p.user_id = s.user_id AND COALESCE(p.quantity, 0) >= 0
    AND p."timestamp" >= s."timestamp" AND p."timestamp" <= s."timestamp" + INTERVAL 24 HOUR)
"""
