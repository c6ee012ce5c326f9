"""Batch jobs: their folders read back equal to the reports, totals agree with the total
reports, result tables hold what was loaded, and a second run replaces the output."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import rows_of, same_rows

from tallyworks.operators import conform as K
from tallyworks.operators import logs as L
from tallyworks.operators import movies as M
from tallyworks.operators import sales as S
from tallyworks.plans import jobs
from tallyworks.plans import over_tables as Q
from tallyworks.sinks.result_tables import ParquetResultTables
from tallyworks.sources.tables import read_csv_text
from tallyworks.schemas import bind_by_name


def fresh() -> str:
    return tempfile.mkdtemp(prefix="job-")


def read_back(spark, path, like):
    """A CSV folder written by a job, typed like ``like``."""
    return bind_by_name(read_csv_text(spark, path), like.schema)


def test_movie_job_outputs_and_totals(spark, sf001):
    movies = Q.movies(spark, sf001)
    out = fresh()
    tables = ParquetResultTables(os.path.join(out, "tables"))
    for _ in range(2):
        job = jobs.movie_report_job(movies, os.path.join(out, "results"), tables)
    totals = M.movie_totals(movies).first().asDict()
    assert job.totals == totals
    valid = M.valid_movies(movies)
    assert same_rows(rows_of(job.result), rows_of(valid))
    for name, report in [
        ("director_stats", M.director_stats(valid)),
        ("genre_stats", M.genre_stats(valid)),
        ("year_stats", M.year_stats(valid)),
    ]:
        assert rows_of(read_back(spark, job.outputs[name], report)) == rows_of(report)
    assert same_rows(rows_of(tables.read(spark, "movies_metadata")), rows_of(M.movie_export(movies)))


def test_sales_job_total_and_table(spark, sf001):
    t = Q.transactions(spark, sf001)
    out = fresh()
    tables = ParquetResultTables(os.path.join(out, "tables"))
    job = jobs.sales_report_job(t, os.path.join(out, "results"), tables)
    assert job.totals["total_sales"] == pytest.approx(S.sales_total(t).first()[0], rel=1e-12)
    report = S.product_sales(t)
    assert rows_of(read_back(spark, job.outputs["report"], report)) == rows_of(report)
    assert same_rows(rows_of(tables.read(spark, "ecommerce_transactions_agg")), rows_of(report))


def test_log_job_totals(spark, sf001):
    logs = Q.logs(spark, sf001)
    out = fresh()
    job = jobs.log_report_job(logs, os.path.join(out, "results"), ParquetResultTables(os.path.join(out, "tables")))
    want = L.log_totals(logs).first().asDict()
    assert job.totals["total_requests"] == want["total_requests"]
    assert job.totals["avg_error_rate"] == pytest.approx(want["avg_error_rate"], rel=1e-12)
    endpoint = L.endpoint_stats(logs)
    assert rows_of(read_back(spark, job.outputs["endpoint_stats"], endpoint)) == rows_of(endpoint)


def test_conform_rounds_and_narrows(spark):
    rows = [(1, "a", "g", 2000, 7.25, 10, "d"), (2, "b", None, None, -7.25, None, None),
            (3, "c", "g", 2001, float("nan"), 5, "d")]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, genre string, year int, rating double, votes bigint, director string")
    got = {r.movie_id: (r.rating, r.votes) for r in K.conform_movie_rows(df).collect()}
    assert {k: (None if v[0] is None else float(v[0]), v[1]) for k, v in got.items()} == {
        1: (7.3, 10), 2: (-7.3, None), 3: (None, 5)
    }
    assert dict(K.conform_movie_rows(df).dtypes)["votes"] == "int"


@pytest.mark.parametrize(
    "row",
    [
        (None, "a", "g", 2000, 7.0, 10, "d"),
        (1, "x" * 256, "g", 2000, 7.0, 10, "d"),
        (1, "a", "g" * 101, 2000, 7.0, 10, "d"),
        (1, "a", "g", 2000, 100.0, 10, "d"),
        (1, "a", "g", 2000, 7.0, 2**31, "d"),
    ],
)
def test_conform_refuses_rows_the_table_would_refuse(spark, row):
    df = spark.createDataFrame([row], "movie_id bigint, title string, genre string, year int, rating double, votes bigint, director string")
    with pytest.raises(Exception):
        K.conform_movie_rows(df).collect()
    tables = ParquetResultTables(fresh())
    with pytest.raises(ValueError):
        tables.replace_rows(df, "movies_metadata")
    assert tables.location(spark, "movies_metadata") is None


def test_conform_sales_total_range(spark):
    df = spark.createDataFrame([(1, "p", "c", 1e10, 1, 5.0)], "product_id bigint, product_name string, category string, total_sales double, transaction_count bigint, avg_price double")
    with pytest.raises(Exception):
        K.conform_sales_rows(df).collect()
    ok = spark.createDataFrame([(1, "p", "c", 9999999999.994, 1, 2.675)], df.schema)
    r = K.conform_sales_rows(ok).first()
    assert float(r.total_sales) == 9999999999.99 and float(r.avg_price) == 2.68


def test_types_can_be_inferred(spark, tmp_path):
    """Made-up purchases whose times the registry's own form would not take."""
    (tmp_path / "in.csv").write_text("product_id,TOTAL_AMOUNT,timestamp,transaction_id\n1,2.5,2026-01-02T03:04:05,7\n1,1e1,2026-01-02T03:04:06,8\n")
    job = jobs.run_cli(spark, ["ecommerce", str(tmp_path / "in.csv"), str(tmp_path / "out"), "--infer-types"])
    assert [(r.product_id, r.total_sales, r.transaction_count) for r in job.result.collect()] == [(1, 12.5, 2)]


def test_jdbc_rows_are_checked_before_any_connection(spark):
    from tallyworks.sinks.result_tables import JdbcResultTables

    # A made-up address: the check must fail first, so no connection is ever tried.
    tables = JdbcResultTables("jdbc:unreachable://nowhere/reports", {"user": "nobody"})
    bad = spark.createDataFrame(
        [(None, "a", "g", 2000, 7.0, 10, "d")],
        "movie_id bigint, title string, genre string, year int, rating double, votes bigint, director string",
    )
    with pytest.raises(ValueError, match="NOT NULL"):
        tables.replace_rows(bad, "movies_metadata")
    with pytest.raises(ValueError):
        tables.replace_rows(bad, "movies_metadata; DROP TABLE x")


def test_result_tables_carry_category_and_an_integer_hour(spark, sf001):
    from tallyworks.operators import conform as Kf

    sales = Kf.conform_to_table(S.product_summary(Q.transactions(spark, sf001)), "ecommerce_transactions_agg")
    assert dict(sales.dtypes)["category"] == "string"
    logs = Kf.conform_to_table(L.hourly_summary(Q.logs(spark, sf001)), "log_analysis_agg")
    assert dict(logs.dtypes) == {
        "hour": "int", "request_count": "int", "error_count": "int", "avg_response_time": "decimal(10,2)"
    }
    assert logs.count() == 24


def test_user_rows_refuse_a_null_user(spark):
    from tallyworks.operators import conform as Kf

    ok = spark.createDataFrame([(1, 2, 30, 15.0)], "user_id bigint, session_count bigint, total_duration_seconds bigint, avg_session_duration double")
    assert float(Kf.conform_user_rows(ok).first().avg_session_duration) == 15.0
    bad = spark.createDataFrame([(None, 2, 30, 15.0)], ok.schema)
    with pytest.raises(ValueError, match="NOT NULL"):
        Kf.assert_conforms(bad, "user_behavior_agg")
