"""Plan shape: no Python evaluation or pair-producing joins in any report, filters and
column pruning reach the Parquet scan, rankings plan as a top-k, and aggregations have a
map-side (partial) step."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tallyworks.plans import over_tables as Q

PURE_PLANS = [
    Q.director_stats, Q.genre_stats, Q.year_stats, Q.movie_ratings, Q.genre_ratings, Q.genre_avg_rating,
    Q.movie_totals, Q.top_rated_movies, Q.top_titles, Q.movie_export, Q.movie_rejects, Q.conform_movie_rows,
    Q.preview_movies, Q.product_sales, Q.product_summary, Q.category_sales, Q.sales_total, Q.category_share,
    Q.sales_bar_series, Q.category_pie_series, Q.conform_sales_rows, Q.describe_transactions,
    Q.user_summary, Q.device_stats, Q.user_total, Q.top_users, Q.approx_user_total,
    Q.approx_daily_active_users, Q.weekly_active_users, Q.hourly_summary, Q.endpoint_stats, Q.log_totals,
    Q.hourly_endpoint_errors, Q.approx_response_percentiles, Q.request_line_series, Q.sql_over_views,
    Q.table_row_counts, Q.report_consistency_check, Q.late_arrivals, Q.dataset_inventory, Q.dataset_row_counts,
    Q.customer_activity, Q.purchase_attribution, Q.products_bought_together, Q.log_visits,
    Q.customer_segments, Q.demand_forecast,
    Q.parse_uploaded_movies, Q.parse_uploaded_transactions, Q.parse_uploaded_sessions, Q.parse_uploaded_logs,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("plan", PURE_PLANS, ids=lambda p: p.__name__)
def test_no_python_and_no_pairwise_joins(spark, sf001, plan):
    text = plan_text(plan(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


def test_filter_pushed_and_columns_pruned(spark, sf001):
    text = plan_text(Q.director_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating)" in text
    (schema,) = read_schemas(text)
    assert schema == "struct<id:bigint,rating:double,votes:bigint,director:string>"

    (schema,) = read_schemas(plan_text(Q.endpoint_stats(spark, sf001)))
    assert "user_agent" not in schema and "ip_address" not in schema

    (schema,) = read_schemas(plan_text(Q.dataset_row_counts(spark, sf001)))
    assert "modified_at" not in schema and "file_id" not in schema


@pytest.mark.parametrize("plan", [Q.top_users, Q.top_rated_movies, Q.top_titles, Q.preview_movies])
def test_rankings_plan_as_top_k(spark, sf001, plan):
    assert "TakeOrderedAndProject" in plan_text(plan(spark, sf001))


@pytest.mark.parametrize("plan", [Q.product_sales, Q.user_summary, Q.hourly_summary, Q.director_stats])
def test_aggregations_are_partial_then_final(spark, sf001, plan):
    text = plan_text(plan(spark, sf001))
    assert "partial_" in text
    assert text.count("HashAggregate") >= 2


def test_jobs_return_what_they_aggregated(spark, sf001):
    for job in (Q.sales_report_job, Q.session_report_job, Q.log_report_job, Q.movie_ratings_job):
        assert sf001 not in plan_text(job(spark, sf001)), job.__name__


def test_scans_of_reports_that_compare(spark, sf001):
    assert plan_text(Q.product_name_variants(spark, sf001)).count("Location: InMemoryFileIndex") == 1
    assert plan_text(Q.report_consistency_check(spark, sf001)).count("Location: InMemoryFileIndex") <= 7
