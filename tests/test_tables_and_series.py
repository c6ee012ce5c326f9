"""Table helpers and chart series on small frames built here: checked names and limits,
sort tie-breaks, default chart columns, and CSV reading bound by header name."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import series as G
from tallyworks.operators import tables as T
from tallyworks.schemas import LOGS
from tallyworks.sources.tables import read_csv_typed


@pytest.mark.parametrize("name", ["movies; DROP TABLE x", "a-b", "", "名字", None])
def test_bad_table_names_are_refused(spark, name):
    with pytest.raises(ValueError):
        T.browse_table(spark, name)


@pytest.mark.parametrize("n", [1.5, "10", True, -1])
def test_limits_must_be_integers(spark, n):
    spark.range(3).createOrReplaceTempView("small")
    with pytest.raises(ValueError):
        T.browse_table(spark, "small", n)


def test_browse_orders_every_column_with_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "z"), (1, None), (1, "a")], "k int, v string")
    df.createOrReplaceTempView("pairs")
    assert [tuple(r) for r in T.browse_table(spark, "pairs", 3).collect()] == [(None, "z"), (1, None), (1, "a")]


def test_sort_report_breaks_ties_on_keys(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 2.0)], "k string, v double")
    assert [r.k for r in T.sort_report(df, "v", True, ["k"]).collect()] == ["d", "a", "b", "c"]
    assert [r.k for r in T.sort_report(df, "v", False, ["k"]).collect()] == ["c", "a", "b", "d"]


def test_series_defaults_and_missing_values(spark):
    df = spark.createDataFrame(
        [(1, "x", 5.0), (2, None, None), (3, "0", 0.0)], "id long, name string, amount double"
    )
    order = [F.asc("id")]
    bar = [tuple(r) for r in G.bar_series(df, order).collect()]
    assert bar == [(0, "1", 5.0), (1, "2", 0.0), (2, "3", 0.0)]
    bar = [tuple(r) for r in G.bar_series(df, order, label="name", value="amount", n=2).collect()]
    assert bar == [(0, "x", 5.0), (1, "", 0.0)]
    pie = [tuple(r) for r in G.pie_series(df, order, label="name", value="amount").collect()]
    assert pie == [(0, "x", 5.0), (1, "项目1", 0.0), (2, "0", 0.0)]
    line = [tuple(r) for r in G.line_series(df, [F.desc("id")], value="amount").collect()]
    assert line == [(0, 0.0), (1, 0.0), (2, 5.0)]


def test_describe_numeric_single_value_has_null_stddev(spark):
    df = spark.createDataFrame([(1, 2.0)], "a long, b double")
    got = {r.summary: (r.a, r.b) for r in T.describe_numeric(df).collect()}
    assert got == {"count": (1.0, 1.0), "mean": (1.0, 2.0), "stddev": (None, None), "min": (1.0, 2.0), "max": (1.0, 2.0)}


def test_typed_csv_binds_by_header_name_and_keeps_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "log_analysis.csv")
    # Made-up log lines: columns reordered, one bad status and one missing field.
    with open(path, "w", encoding="utf-8") as f:
        f.write("status_code,log_id,timestamp,endpoint,method,response_time_seconds,user_agent,ip_address\n")
        f.write("200,1,2024-01-01 10:00:00,/a,GET,0.5,ua,10.0.0.1\n")
        f.write("N/A,2,2024-01-01 11:00:00,/b,POST,1.5,ua,10.0.0.2\n")
        f.write("404,3,2024-01-01 12:00:00,/c,GET\n")
    rows = {r.log_id: r for r in read_csv_typed(spark, path, LOGS).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].status_code == 200 and rows[1].endpoint == "/a"
    assert rows[2].status_code is None and rows[2].response_time_seconds == 1.5
    assert rows[3].status_code == 404 and rows[3].response_time_seconds is None


def test_browse_a_published_result_table(spark):
    from tallyworks.sinks.result_tables import ParquetResultTables

    tables = ParquetResultTables(tempfile.mkdtemp(prefix="tables-"))
    tables.replace_table(spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string"), "log_analysis_agg")
    got = [tuple(r) for r in T.browse_table(spark, "log_analysis_agg", 2, order_by=["k"], source=tables).collect()]
    assert got == [(1, "a"), (2, "b")]
