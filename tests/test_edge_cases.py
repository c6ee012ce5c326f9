"""Hand-computed results on small inputs built here: nulls, bounds, NaN, zero
denominators, status 201, hours spanning two days and empty inputs."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from tallyworks.operators import checks as C
from tallyworks.operators import logs as L
from tallyworks.operators import movies as M
from tallyworks.operators import sales as S
from tallyworks.schemas import LOGS, MOVIES, SESSIONS, TRANSACTIONS


def ts(s: str) -> datetime:
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def movies(spark):
    rows = [
        (1, "甲", "剧情", 2000, 10.0, 100, "Ann"),
        (2, "B", "剧情/爱情", 2000, 0.0, None, "Ann"),
        (3, "C", "剧情", 2001, 8.0, 50, None),
        (4, "D", "剧情", 2001, 10.5, 10, "Bo"),
        (5, "E", "Comedy", 2002, None, 10, "Bo"),
        (6, "F", "Comedy", 2002, -0.5, 10, "Bo"),
    ]
    return spark.createDataFrame(rows, MOVIES)


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        (1, 1, 1, "Atlas", "Books", 1, 10.0, 10.0, ts("2024-01-01 00:00:00")),
        (2, 2, 1, "Atlas", "Books", 3, 20.0, 60.0, ts("2024-01-02 00:00:00")),
        (None, 2, 2, "Mug", "Home", 2, 15.0, 30.0, ts("2024-01-02 00:00:00")),
    ]
    return spark.createDataFrame(rows, TRANSACTIONS)


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        (1, 1, 100, 1, 1, "Mobile", "Chrome", ts("2024-01-01 00:00:00")),
        (2, 1, 300, 9, 0, "Desktop", "Chrome", ts("2024-01-01 00:00:00")),
        (3, 2, 50, 0, 0, "Mobile", "Edge", ts("2024-01-01 00:00:00")),
        (4, None, 30, 2, 1, "Mobile", "Edge", ts("2024-01-01 00:00:00")),
    ]
    return spark.createDataFrame(rows, SESSIONS)


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        (1, ts("2024-01-01 10:00:00"), "/a", "GET", 200, 0.5, "x", "10.0.0.1"),
        (2, ts("2024-01-02 10:59:59"), "/a", "GET", 201, 1.5, "x", "10.0.0.1"),
        (3, ts("2024-01-02 10:30:00"), "/a", "POST", 400, 1.0, "x", "10.0.0.1"),
        (4, ts("2024-01-02 10:30:00"), "/a", "POST", None, None, "x", "10.0.0.1"),
        (5, ts("2024-01-01 11:00:00"), "/b", "GET", 500, 2.0, "x", "10.0.0.1"),
    ]
    return spark.createDataFrame(rows, LOGS)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_valid_movies_and_totals(movies):
    assert sorted(r.id for r in M.valid_movies(movies).collect()) == [1, 2, 3]
    assert collect(M.movie_totals(movies)) == [(6, 3)]


def test_director_stats_nulls_and_order(movies):
    assert collect(M.director_stats(M.valid_movies(movies))) == [(None, 8.0, 1, 50), ("Ann", 5.0, 2, 100)]


def test_genre_stats_compound_genre_is_one_value(movies):
    assert collect(M.genre_stats(M.valid_movies(movies))) == [("剧情", 9.0, 2, 75.0), ("剧情/爱情", 0.0, 1, None)]


def test_genre_ratings_do_not_filter(movies):
    assert collect(M.genre_ratings(movies)) == [("剧情", 9.5, 3), ("剧情/爱情", 0.0, 1), ("Comedy", -0.5, 1)]


def test_movie_rejects_cover_the_rest(spark, movies):
    extra = spark.createDataFrame([(7, "G", None, None, float("nan"), None, None)], MOVIES)
    rejects = collect(M.movie_rejects(movies.unionByName(extra)))
    reasons = {r[0]: r[3] for r in rejects}
    assert reasons == {4: "above_range", 5: "missing", 6: "below_range", 7: "not_a_number"}


def test_nan_ranks_first_and_null_last(spark):
    rows = [(1, "a", None, None, float("nan"), None, None), (2, "b", None, None, None, None, None),
            (3, "c", None, None, 5.0, None, None), (3, "c", None, None, 7.0, None, None)]
    got = collect(M.movie_ratings(spark.createDataFrame(rows, MOVIES)))
    assert got[0][0] == 1 and math.isnan(got[0][2]) and got[0][3] == 1
    assert got[1] == (3, "c", 6.0, 2)
    assert got[2] == (2, "b", None, 0)


def test_product_sales_unweighted_price_and_null_id(transactions):
    assert collect(S.product_sales(transactions)) == [
        (1, "Atlas", "Books", 70.0, 2, 15.0, 4),
        (2, "Mug", "Home", 30.0, 0, 15.0, 2),
    ]
    assert collect(S.sales_total(transactions)) == [(100.0,)]
    assert collect(S.category_share(transactions)) == [("Books", 70.0, 70.0), ("Home", 30.0, 30.0)]


def test_hourly_stats_status_rules_and_shared_hours(logs):
    assert collect(L.hourly_stats(logs)) == [(10, 4, 1, 1.0, 1, 0.25), (11, 1, 1, 2.0, 0, 1.0)]
    summary = {r.hour: r.error_count for r in L.hourly_summary(logs).collect()}
    assert summary == {10: 1, 11: 1}
    assert collect(L.log_totals(logs)) == [(5, 0.625)]


def test_share_is_null_when_overall_total_is_zero(spark):
    rows = [(1, 1, 1, "a", "X", 1, 5.0, 5.0, ts("2024-01-01 00:00:00")),
            (2, 1, 1, "a", "Y", 1, -5.0, -5.0, ts("2024-01-01 00:00:00")),
            (3, 1, 1, "a", "Z", 1, None, None, ts("2024-01-01 00:00:00"))]
    got = {r.category: r.share_pct for r in S.category_share(spark.createDataFrame(rows, TRANSACTIONS)).collect()}
    assert got == {"X": None, "Y": None, "Z": None}


def test_consistency_check_agrees_and_fails_on_mismatch(spark, transactions, logs, movies):
    got = {r.check_name: r.agrees for r in C.report_consistency_check(transactions, logs, movies).collect()}
    assert got == {
        "errors_hourly_vs_endpoint": True,
        "requests_hourly_vs_endpoint": True,
        "sales_category_vs_total": True,
        "sales_product_vs_total": True,
        "valid_movies_director": True,
    }
    from pyspark.sql import functions as F

    assert C.report_consistency_check is not None
    left, right = F.lit(1.0), F.lit(2.0)
    assert spark.range(1).select(C.agrees(left, right)).first()[0] is False
    assert spark.range(1).select(C.agrees(F.lit(None).cast("double"), F.lit(None).cast("double"))).first()[0] is True
