"""Customers scored by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of values that are counted side by side.
BLOCKS = 256


def score_floors(values: DataFrame) -> DataFrame:
    """The smallest values that score 2, 3, 4 and 5, for each measure: measure, floors.

    ``values`` has measure and value, a row for each customer. The score is 5 * c / n, rounded up,
    where c of n customers have at most the value. Equal values are one row from the start. The rest is
    counted in blocks of close values, whose totals are then added up.
    """
    counted = values.groupBy("measure", "value").agg(F.count("*").alias("customers"))
    bounds = counted.groupBy("measure").agg(F.percentile_approx("value", [k / BLOCKS for k in range(1, BLOCKS)]).alias("bounds"))
    placed = counted.join(bounds, "measure").selectExpr("measure", "value", "customers", "size(filter(bounds, b -> b < value)) AS block")
    blocks = placed.groupBy("measure", "block").agg(F.sum("customers").alias("within")).selectExpr(
        "measure",
        "block",
        "sum(within) OVER (PARTITION BY measure ORDER BY block) - within AS before",
        "sum(within) OVER (PARTITION BY measure) AS total",
    )
    at_most = F.expr("before + sum(customers) OVER (PARTITION BY measure, block ORDER BY value)")
    reached = placed.join(blocks, ["measure", "block"]).withColumn("at_most", at_most)
    return reached.groupBy("measure").agg(F.array(*(F.min(F.when(5 * F.col("at_most") > k * F.col("total"), F.col("value"))) for k in range(1, 5))).alias("floors"))


def customer_segments(transactions: DataFrame) -> DataFrame:
    """Per user_id: last_purchase, purchase_count, total_sales (rounded to cents), and for each a score from 1 to 5.

    Fives go to the most recent, most frequent and highest buyers: recency_score, frequency_score
    and monetary_score. Equal values score the same. Missing amounts and NaN add nothing.
    """
    amount = F.nanvl("total_amount", F.lit(None).cast("double"))
    users = transactions.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.max("timestamp").alias("last_purchase"),
        F.count("*").alias("purchase_count"),
        F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2).alias("total_sales"),
    )
    measures = {
        "recency": F.expr("CAST(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', last_purchase) AS DOUBLE)"),
        "frequency": F.col("purchase_count").cast("double"),
        "monetary": F.col("total_sales"),
    }
    values = users.select(F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()))))
    floors = score_floors(values).agg(F.map_from_entries(F.collect_list(F.struct("measure", "floors")))).scalar()

    def score(measure: str) -> Column:
        reached = F.filter(F.col("floors")[measure], lambda floor: floor <= measures[measure])
        return (1 + F.size(reached)).alias(f"{measure}_score")

    return users.withColumn("floors", floors).select("user_id", "last_purchase", "purchase_count", "total_sales", *map(score, measures))


# Equivalent SQL (DuckDB) over a view named shop_transactions.
CUSTOMER_SEGMENTS_SQL = """
WITH u AS (SELECT user_id, MAX("timestamp") AS last_purchase, COUNT(*) AS purchase_count,
                  ROUND(COALESCE(SUM(total_amount) FILTER (NOT ISNAN(total_amount)), 0), 2) AS total_sales
           FROM shop_transactions WHERE user_id IS NOT NULL GROUP BY user_id),
     c AS (SELECT *, COUNT(*) OVER () AS n, COUNT(*) OVER (ORDER BY last_purchase) AS r,
                  COUNT(*) OVER (ORDER BY purchase_count) AS f, COUNT(*) OVER (ORDER BY total_sales) AS m FROM u)
SELECT user_id, last_purchase, purchase_count, total_sales, CAST((5 * r + n - 1) // n AS INT) AS recency_score,
       CAST((5 * f + n - 1) // n AS INT) AS frequency_score, CAST((5 * m + n - 1) // n AS INT) AS monetary_score
FROM c
"""
