"""Table-level helpers: sorting, previews, browsing, row counts, summaries and SQL.

Limits here are the feature itself (a preview, a browse page), and each sits next to its
sort so Spark plans a top-k instead of a full sort.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

_NAME = re.compile(r"[A-Za-z0-9_]+")


def check_table_name(name: str) -> str:
    """A table name made only of letters, digits and underscores; anything else raises."""
    if not isinstance(name, str) or not _NAME.fullmatch(name):
        raise ValueError(f"invalid table name: {name!r}")
    return name


def check_limit(n: object) -> int:
    """A non-negative integer row limit; booleans, floats and text raise."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"limit must be a non-negative integer, got {n!r}")
    return n


def sort_report(df: DataFrame, by: str, descending: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Global sort on one column, ties broken by ``keys`` ascending.

    Nulls come last when descending and first when ascending.
    """
    first = F.desc_nulls_last(by) if descending else F.asc_nulls_first(by)
    return df.orderBy(first, *[F.asc_nulls_first(k) for k in keys])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, as jobs print after running; sorted first when ``order_by``
    is given, otherwise whichever rows Spark reaches first."""
    n = check_limit(n)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def browse_table(
    spark: SparkSession,
    table: str,
    n: int = 100,
    order_by: Sequence[str] | None = None,
    source=None,
) -> DataFrame:
    """The first ``n`` rows of a table in the given order, columns unchanged.

    The table is a session table or view, or, with ``source`` (result tables such as
    ``ParquetResultTables`` or ``JdbcResultTables``), a published result table. The name
    must be letters, digits and underscores and ``n`` an integer. Without ``order_by``
    every column is used, ascending with nulls first, so the page is stable. Chart pages
    use ``n=50``.
    """
    table = check_table_name(table)
    df = source.read(spark, table) if source is not None else spark.table(table)
    n = check_limit(n)
    order = list(order_by) if order_by else df.columns
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count; each count is one aggregation that
    Parquet can answer from file footers."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_result(df: DataFrame) -> DataFrame:
    """Spark's printed summary: count, mean, stddev, min and max per column, as text."""
    return df.describe()


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of each numeric column, as numbers.

    All statistics come from one aggregation pass; ``stack`` then turns the single row
    into five labelled rows. stddev is null for fewer than two values.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    columns = list(columns)
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": lambda c: F.avg(F.col(c).cast("double")),
        "stddev": lambda c: F.stddev_samp(F.col(c).cast("double")),
        "min": lambda c: F.min(c).cast("double"),
        "max": lambda c: F.max(c).cast("double"),
    }
    aggs = [fn(c).alias(f"{s}__{i}") for s, fn in stats.items() for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{i}`" for i in range(len(columns))) for s in stats
    )
    names = ", ".join(["summary"] + [f"`{c}`" for c in columns])
    return wide.selectExpr(f"stack({len(stats)}, {rows}) AS ({names})")


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``views`` as session temp views and run ``query`` over them.

    Values are passed as named parameters (``:name``), never pasted into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(check_table_name(name))
    return spark.sql(query, args=dict(args) if args else None)


# Equivalent SQL (DuckDB).
TABLE_ROW_COUNTS_SQL = """
SELECT 'movies' AS table_name, COUNT(*) AS row_count FROM movies
UNION ALL SELECT 'shop_transactions', COUNT(*) FROM shop_transactions
UNION ALL SELECT 'user_sessions', COUNT(*) FROM user_sessions
UNION ALL SELECT 'access_logs', COUNT(*) FROM access_logs
"""

BROWSE_MOVIES_SQL = """
SELECT * FROM movies
ORDER BY id NULLS FIRST, title NULLS FIRST, genre NULLS FIRST, year NULLS FIRST,
         rating NULLS FIRST, votes NULLS FIRST, director NULLS FIRST
LIMIT 100
"""

DESCRIBE_TRANSACTIONS_SQL = """
SELECT 'count' AS summary,
  CAST(COUNT(transaction_id) AS DOUBLE) AS transaction_id, CAST(COUNT(user_id) AS DOUBLE) AS user_id,
  CAST(COUNT(product_id) AS DOUBLE) AS product_id, CAST(COUNT(quantity) AS DOUBLE) AS quantity,
  CAST(COUNT(price) AS DOUBLE) AS price, CAST(COUNT(total_amount) AS DOUBLE) AS total_amount
FROM shop_transactions
UNION ALL
SELECT 'mean', AVG(transaction_id), AVG(user_id), AVG(product_id), AVG(quantity), AVG(price),
  AVG(total_amount)
FROM shop_transactions
UNION ALL
SELECT 'stddev', STDDEV_SAMP(transaction_id), STDDEV_SAMP(user_id), STDDEV_SAMP(product_id),
  STDDEV_SAMP(quantity), STDDEV_SAMP(price), STDDEV_SAMP(total_amount)
FROM shop_transactions
UNION ALL
SELECT 'min', CAST(MIN(transaction_id) AS DOUBLE), CAST(MIN(user_id) AS DOUBLE),
  CAST(MIN(product_id) AS DOUBLE), CAST(MIN(quantity) AS DOUBLE), MIN(price), MIN(total_amount)
FROM shop_transactions
UNION ALL
SELECT 'max', CAST(MAX(transaction_id) AS DOUBLE), CAST(MAX(user_id) AS DOUBLE),
  CAST(MAX(product_id) AS DOUBLE), CAST(MAX(quantity) AS DOUBLE), MAX(price), MAX(total_amount)
FROM shop_transactions
"""
