"""Result tables and report folders stay readable through failed and interrupted writes."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import rows_of

from tallyworks.operators.conform import conform_checked
from tallyworks.plans import over_tables as Q
from tallyworks.plans.purchases import clean_purchases_job
from tallyworks.plans.refresh import refresh_result_tables
from tallyworks.sinks.result_tables import ParquetResultTables, swap_rows

HOURLY = "hour int, request_count long, error_count long, avg_response_time double"


@pytest.fixture
def tables():
    return ParquetResultTables(tempfile.mkdtemp(prefix="published-"))


def failing(spark):
    return spark.range(100).selectExpr("IF(id = 99, raise_error('made up to fail'), id) AS k")


def test_a_failed_write_leaves_all_tables_as_they_were(spark, tables):
    tables.replace_together({"first_table": spark.range(3), "second_table": spark.range(4)})
    with pytest.raises(Exception, match="made up to fail"):
        tables.replace_together({"first_table": spark.range(9), "second_table": failing(spark)})
    assert [tables.read(spark, t).count() for t in ("first_table", "second_table")] == [3, 4]
    tables.replace_table(spark.range(5), "first_table")
    assert [tables.read(spark, t).count() for t in ("first_table", "second_table")] == [5, 4]


def test_an_unpublished_table_is_an_error(spark, tables):
    with pytest.raises(FileNotFoundError):
        tables.read(spark, "first_table")


def test_a_table_can_be_rewritten_from_itself(spark, tables):
    tables.replace_table(spark.range(3), "first_table")
    tables.replace_table(tables.read(spark, "first_table").selectExpr("id + 1 AS id"), "first_table")
    assert rows_of(tables.read(spark, "first_table").orderBy("id")) == [(1,), (2,), (3,)]


def test_refresh_sets_refused_rows_aside(spark, tables):
    hours = spark.createDataFrame([(0, 5, 1, 0.125), (1, 2**31, 0, 1.0), (None, 1, 0, None)], HOURLY)
    films = spark.createDataFrame([(1, "t" * 256), (2, "fits"), (None, "no id")], "movie_id long, title string")
    films = films.selectExpr("*", "'g' AS genre", "2000 AS year", "7.25D AS rating", "3L AS votes", "'d' AS director")
    rejects = tempfile.mkdtemp(prefix="rejects-")
    found = refresh_result_tables({"log_analysis_agg": hours, "movies_metadata": films}, tables, f"{rejects}/1")
    counts = {r.result_table: (r.loaded_count, r.rejected_count) for r in found.collect()}
    assert counts["movies_metadata"] == (1, 2)
    assert sum(counts["log_analysis_agg"]) == 3 and counts["log_analysis_agg"][1] >= 1
    assert rows_of(tables.read(spark, "movies_metadata").select("movie_id", "title")) == [(2, "fits")]
    assert all(r[-1] for r in spark.read.parquet(f"{rejects}/1/movies_metadata").collect())
    refresh_result_tables({"movies_metadata": films}, tables, f"{rejects}/2")
    assert tables.read(spark, "movies_metadata").count() == 1


def test_a_bad_row_fails_before_anything_is_returned(spark):
    with pytest.raises(ValueError, match="request_count"):
        conform_checked(spark.createDataFrame([(1, 2**31, 0, 1.0)], HOURLY), "log_analysis_agg")


def test_a_refresh_runs_again_after_a_stop(spark, tables, odd, monkeypatch):
    out = tables.root
    monkeypatch.setattr(ParquetResultTables, "replace_together", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        Q.refresh_result_tables(spark, odd, out)
    monkeypatch.undo()
    first = rows_of(Q.refresh_result_tables(spark, odd, out).orderBy("result_table"))
    assert rows_of(Q.refresh_result_tables(spark, odd, out).orderBy("result_table")) == first and len(first) == 4
    assert ParquetResultTables(f"{out}/tables").read(spark, "user_behavior_agg").count() == next(r[1] for r in first if r[0] == "user_behavior_agg")


def test_purchases_are_cleaned_again_into_the_same_folder(spark, odd, tmp_path):
    bought = Q.transactions(spark, odd)
    assert clean_purchases_job(bought, str(tmp_path)).count() == clean_purchases_job(bought, str(tmp_path)).count()


def test_of_overlapping_commits_the_later_one_counts(spark, tables, monkeypatch):
    tables.replace_table(spark.range(1), "first_table")
    seen = tables._current(spark).collect()
    # Both commits see the same earlier one.
    monkeypatch.setattr(tables, "_current", lambda s: s.createDataFrame(seen, "table string, last struct<number: long, version: string>"))
    for rows in range(2, 8):
        tables.replace_table(spark.range(rows), "first_table")
    monkeypatch.undo()
    assert tables.read(spark, "first_table").count() == 7


class Recorder:
    """Stands for a database connection and its statements; notes what is asked of it."""

    def __init__(self, fail=None):
        self.fail, self.asked = fail, []

    def createStatement(self):
        return self

    def executeUpdate(self, sql):
        self.asked.append(sql.split(" ")[0])
        if sql.startswith(self.fail or "-"):
            raise ValueError("made up to fail")

    def __getattr__(self, name):
        return lambda *_: self.asked.append(name)


def test_database_rows_are_swapped_in_one_transaction():
    good, bad = Recorder(), Recorder("INSERT")
    swap_rows(good, "first_table", "staging", ["a", "b"])
    assert good.asked == ["setAutoCommit", "DELETE", "INSERT", "commit", "setAutoCommit", "DROP"]
    with pytest.raises(ValueError, match="made up"):
        swap_rows(bad, "first_table", "staging", ["a", "b"])
    assert bad.asked == ["setAutoCommit", "DELETE", "INSERT", "rollback", "setAutoCommit", "DROP"]
