"""Expected sales of the coming days, for restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: After so many days, a day's sales count half.
HALF_LIFE = 28


def demand_forecast(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Units of each product that will sell on each of the ``days`` after the latest purchase: product_id, day, forecast.

    A product sells at its weighted mean rate, where recent days weigh more and days without
    sales count as zero. How sales spread over the week is learned from all products together, as
    one product's weekdays say little. Returns reduce demand, but never below zero.
    """
    sold = transactions.select("product_id", F.to_date("timestamp").alias("day"), F.col("quantity").cast("long").alias("quantity"))
    span = sold.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    sold = sold.groupBy("product_id", "day").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")).withColumn("span", span)
    weight = f"pow(0.5, datediff(span.last, day) / {HALF_LIFE})"
    # The weights of all days from the first to the last add up to this.
    weights = f"(1 - pow(0.5, (datediff(first(span.last), first(span.first)) + 1) / {HALF_LIFE})) / (1 - pow(0.5, 1 / {HALF_LIFE}))"
    rates = sold.groupBy("product_id").agg(F.expr(f"greatest(sum(quantity * {weight}) / ({weights}), 0D) AS rate"), F.expr("first(span.last) AS last"))
    daily = sold.groupBy("day").agg(F.sum("quantity").alias("quantity"))
    weekdays = daily.groupBy(F.weekday("day").alias("weekday")).agg(F.greatest(F.avg("quantity"), F.lit(0.0)).alias("mean"))
    # Without sales on all seven weekdays, they are taken to be alike.
    shares = weekdays.agg(F.expr("IF(count_if(mean > 0) = 7, map_from_entries(collect_list(struct(weekday, mean))), NULL) AS means"), F.avg("mean").alias("mean"))
    share = shares.select(F.expr("transform_values(means, (k, v) -> v / mean)")).scalar()
    coming = rates.select("product_id", "rate", F.explode(F.expr(f"sequence(date_add(last, 1), date_add(last, {days}))")).alias("day")).withColumn("share", share)
    return coming.selectExpr("product_id", "day", "rate * coalesce(share[weekday(day)], 1D) AS forecast")
