"""Products that customers are likely to buy next."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.workspace import checkpoint_root, stage

#: Tastes that the model tells apart, and how often it refines them.
FACTORS = 8
PASSES = 8

#: So many users and products are compared at once by one task.
USERS_PER_BLOCK = 1024
PRODUCTS_PER_BLOCK = 8192


def numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Every different value of ``key`` with a ``number`` from 0 without gaps.

    Values are counted within the tasks that write them; only the tasks' totals are added up in one place.
    """
    kept = stage(rows.sparkSession, rows.select(key).distinct().withColumn("place", F.monotonically_increasing_id()), "numbered")
    kept = kept.selectExpr(key, "shiftright(place, 33) AS task", "place & 8589934591 AS row")
    before = "coalesce(sum(rows) OVER (ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before"
    tasks = kept.groupBy("task").agg(F.count("*").alias("rows")).selectExpr("task", before)
    return kept.join(tasks, "task").select(key, (F.col("before") + F.col("row")).cast("int").alias(number))


def best_left(users: pd.DataFrame, products: pd.DataFrame, n: int) -> pd.DataFrame:
    """For each of some users the ``n`` best of some products that the user doesn't own, by the product of their tastes."""
    products = products.sort_values("product_id")
    ids = products["product_id"].to_numpy()
    if users.empty or not len(ids):
        return pd.DataFrame({"user": [], "product_id": [], "rating": []})
    ratings = np.stack(users["taste"]) @ np.stack(products["taste"]).T
    owner, owned = np.repeat(np.arange(len(users)), users["owned"].str.len()), np.concatenate(users["owned"].to_list())
    place = np.searchsorted(ids, owned).clip(max=len(ids) - 1)
    here = ids[place] == owned
    ratings[owner[here], place[here]] = -np.inf
    best = np.argsort(-ratings, axis=1, kind="stable")[:, :n]  # of equal ones the smaller product_id
    found = pd.DataFrame({"user": np.repeat(users["user"].to_numpy(), best.shape[1]), "product_id": ids[best].ravel(), "rating": np.take_along_axis(ratings, best, 1).ravel()})
    return found[found["rating"] > -np.inf]


def recommend_products(transactions: DataFrame, n: int = 10) -> DataFrame:
    """``n`` products for every user that the user hasn't bought, or all that are left: user_id, rank, product_id, score.

    A factor model learns tastes from who bought what; repeats count once. Its size grows with
    the users and products, not with their pairs. Blocks of users meet blocks of products, and
    only the best new products of each user leave a block.
    """
    spark = transactions.sparkSession
    checkpoint_root(spark)
    bought = transactions.where("user_id IS NOT NULL AND product_id IS NOT NULL").select("user_id", "product_id").distinct()
    users, products = (stage(spark, numbered(bought, f"{k}_id", k), "numbers") for k in ("user", "product"))
    pairs = stage(spark, bought.join(users, "user_id").join(products, "product_id").select("user", "product", "product_id", F.lit(1.0).alias("bought")), "bought")
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, product_id long, score double")
    model = ALS(rank=FACTORS, maxIter=PASSES, implicitPrefs=True, userCol="user", itemCol="product", ratingCol="bought", seed=1).fit(pairs)
    owned = pairs.groupBy("user").agg(F.collect_set("product_id").alias("owned"))
    tastes = model.userFactors.selectExpr("id AS user", "features AS taste").join(owned, "user").withColumn("users", F.expr(f"user DIV {USERS_PER_BLOCK}"))
    items = model.itemFactors.selectExpr("id AS product", "features AS taste").join(products, "product").withColumn("products", F.expr(f"product DIV {PRODUCTS_PER_BLOCK}"))
    tastes = tastes.crossJoin(products.select(F.expr(f"product DIV {PRODUCTS_PER_BLOCK} AS products")).distinct())
    items = items.crossJoin(users.select(F.expr(f"user DIV {USERS_PER_BLOCK} AS users")).distinct())
    blocks = tastes.groupBy("users", "products").cogroup(items.groupBy("users", "products"))
    found = blocks.applyInPandas(lambda some, others: best_left(some, others, n), "user int, product_id long, rating float")
    ranked = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY user ORDER BY rating DESC, product_id)")).where(F.col("rank") <= n)
    return ranked.join(users, "user").select("user_id", "rank", "product_id", F.col("rating").cast("double").alias("score"))
