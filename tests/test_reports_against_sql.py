"""Each report equals its equivalent SQL run by DuckDB over the same tables.

Reports with an order are compared row by row (order included); unordered reports as
multisets. Run over the sf0.01 tables and over the odd tables (nulls, repeats, dirty keys).
"""

from __future__ import annotations

import pytest
from conftest import duck, rows_of, sql_rows
from tallyworks.operators import movies as M
from tallyworks.operators import tables as T
from tallyworks.plans import over_tables as Q


def test_top_titles_with_small_threshold(spark, odd):
    """With a threshold the data reaches, the SQL ranking returns groups in order."""
    movies = Q.movies(spark, odd)
    got = rows_of(M.top_titles(spark, movies, min_count=2, n=5))
    want = sql_rows(duck(odd), M.TOP_TITLES_SQL.replace(">= 100", ">= 2").replace("LIMIT 10", "LIMIT 5"))
    assert got == want
    assert all(r[3] >= 2 for r in got)
