"""Forecasts of demand, against what was sold later."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.demand import demand_forecast
from tallyworks.plans import over_tables as Q


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_better_than_repeating_last_week(spark, request, name):
    rows = Q.transactions(spark, request.getfixturevalue(name))
    last = rows.agg(F.max(F.to_date("timestamp"))).first()[0]
    cut, before = last - timedelta(7), last - timedelta(14)
    earlier = rows.where(F.to_date("timestamp") <= F.lit(cut))
    forecast = demand_forecast(earlier).collect()
    real, naive = Counter(), Counter()
    for product, day, quantity in rows.select("product_id", F.to_date("timestamp"), F.coalesce("quantity", F.lit(0))).collect():
        if day > before:
            (real if day > cut else naive)[product] += quantity
    expected = Counter()
    for r in forecast:
        assert r.forecast >= 0 and cut < r.day <= last
        expected[r.product_id] += r.forecast
    products = {r[0] for r in earlier.select("product_id").distinct().collect()}
    assert set(expected) == products and len(forecast) == 7 * len(products)
    error, worst = (sum((guess[p] - real[p]) ** 2 for p in products) for guess in (expected, naive))
    assert error <= 0.75 * worst


def test_few_days_and_odd_rows(spark):
    """Made-up purchases: three units a day, only returns, and no quantity at all."""
    days = [datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [(1, d, 3) for d in days] + [(2, days[0], -4), (3, days[1], None)]
    table = spark.createDataFrame(rows, "product_id long, timestamp timestamp_ntz, quantity int")
    found = {(r.product_id, r.day): r.forecast for r in demand_forecast(table, days=2).collect()}
    coming = [date(2026, 1, 4), date(2026, 1, 5)]
    assert found == {(p, d): pytest.approx(v) for p, v in ((1, 3), (2, 0), (3, 0)) for d in coming}
    assert demand_forecast(table.where("product_id > 3")).count() == 0
