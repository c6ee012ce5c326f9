"""CSV inputs as they come: long fields, compressed files, folders, and a header for each file.
All rows are made up for the test."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from conftest import rows_of
from tallyworks.sources.tables import file_headers, read_input


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="inputs-")


def test_each_file_binds_by_its_own_header(spark, folder):
    os.makedirs(f"{folder}/day=1")
    with open(f"{folder}/day=1/a b.txt", "w") as f:
        f.write("id,title,rating\n1,one,7.5\n")
    with gzip.open(f"{folder}/part-2.gz", "wt") as f:
        f.write('\n RATING ,extra,Title,id\n8.5,?,"two, ""2""",2\n,,"",3\n')
    rows = read_input(spark, folder, "movies").select("id", "title", "rating").orderBy("id")
    assert rows_of(rows) == [(1, "one", 7.5), (2, 'two, "2"', 8.5), (3, "", None)]


def test_one_compressed_file(spark, folder):
    with gzip.open(f"{folder}/movies.csv.gz", "wt") as f:
        f.write("title,id\na,1\nb,2\n")
    assert read_input(spark, f"{folder}/movies.csv.gz", "movies").count() == 2


def test_parquet_under_any_folder_name(spark, folder):
    spark.range(3).selectExpr("id", "'t' AS title").write.parquet(f"{folder}/films")
    assert read_input(spark, f"{folder}/films", "movies").count() == 3


def test_headers_are_found_without_sorting_the_lines(spark, folder):
    for name, text in (("a", "\n\nid,title\n1,x\n"), ("b", 'id,title\n2,"y\nz"\n'), ("c", "title,id\nx,1\n")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    headers = file_headers(spark, folder)
    a, b, c = headers.orderBy("file").collect()
    assert a.header == b.header != c.header and [r.broken for r in (a, b, c)] == [False, True, False]
    assert "Sort" not in headers._jdf.queryExecution().executedPlan().toString()
