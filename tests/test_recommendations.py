"""Recommended products: complete, new to the user, and about as good as the best sellers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import recommendations
from tallyworks.operators.recommendations import recommend_products
from tallyworks.plans import over_tables as Q


def test_later_purchases_are_recommended(spark, sf001):
    rows = Q.transactions(spark, sf001).where("user_id IS NOT NULL").select("user_id", "product_id", "timestamp")
    cut = rows.agg(F.expr("max(timestamp) - INTERVAL 14 DAYS")).first()[0]
    before = {tuple(r) for r in rows.where(F.col("timestamp") < F.lit(cut)).select("user_id", "product_id").collect()}
    after = {tuple(r) for r in rows.where(F.col("timestamp") >= F.lit(cut)).select("user_id", "product_id").collect()}
    found = defaultdict(list)
    for r in recommend_products(rows.where(F.col("timestamp") < F.lit(cut))).collect():
        found[r.user_id].append((r.rank, r.product_id, r.score))
    best_sellers = [p for p, _ in Counter(p for _, p in before).most_common()]
    hits = popular_hits = 0
    users = {u for u, _ in before}
    assert set(found) == users
    for user in users:
        own = sorted(found[user])
        assert [r for r, _, _ in own] == list(range(1, 11)) and len({p for _, p, _ in own}) == 10
        assert [s for _, _, s in own] == sorted((s for _, _, s in own), reverse=True)
        assert not any((user, p) in before for _, p, _ in own)
        hits += sum((user, p) in after for _, p, _ in own)
        new = [p for p in best_sellers if (user, p) not in before][:10]
        popular_hits += sum((user, p) in after for p in new)
    assert hits >= popular_hits / 2


def test_few_products_and_repeats(spark):
    """Made-up purchases: whoever has bought everything gets nothing."""
    rows = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (1, 12), (2, 10), (3, 12), (None, 10)], "user_id long, product_id long")
    found = {(r.user_id, r.product_id) for r in recommend_products(rows).collect()}
    assert found == {(2, 11), (2, 12), (3, 10), (3, 11)}


def test_blocks_of_users_and_products(spark, monkeypatch):
    """Made-up purchases: small blocks give what one large block gives."""
    rows = spark.createDataFrame([(u, p) for u in range(9) for p in range(12) if (u * p + u) % 4 < 2], "user_id long, product_id long")
    whole = {(r.user_id, r.rank): r.score for r in recommend_products(rows, 3).collect()}
    monkeypatch.setattr(recommendations, "USERS_PER_BLOCK", 4)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 5)
    parts = {(r.user_id, r.rank): r.score for r in recommend_products(rows, 3).collect()}
    assert parts == pytest.approx(whole, abs=1e-5)
