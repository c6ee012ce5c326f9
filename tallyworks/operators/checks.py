"""Cross-report checks: the published reports must agree on sales, requests, errors and
valid movies.

Each check compares two single numbers computed from different reports. Every number is a
one-row aggregation; the numbers are unioned as (check, side, value) rows and pivoted with
one small aggregation, so no cross join is needed. Totals are taken over the unsorted
reports, since Spark keeps a sort under a floating-point sum. A disagreeing check fails the
job when the result is computed (``raise_error``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators import logs as L
from tallyworks.operators import movies as M
from tallyworks.operators import sales as S

RELATIVE_TOLERANCE = 1e-9


def _measures(df: DataFrame, *values: tuple[str, str, Column]) -> DataFrame:
    """(check_name, side, value) rows for one report, all from one aggregation of it."""
    sums = df.agg(*(value.cast("double").alias(f"v{k}") for k, (_, _, value) in enumerate(values)))
    rows = [F.struct(F.lit(check).alias("check_name"), F.lit(side).alias("side"), F.col(f"v{k}").alias("value")) for k, (check, side, _) in enumerate(values)]
    return sums.select(F.inline(F.array(*rows)))


def agrees(left: Column, right: Column, tolerance: float = RELATIVE_TOLERANCE) -> Column:
    """Equal within a relative tolerance; two nulls agree, one null does not."""
    close = F.abs(left - right) <= F.lit(tolerance) * F.greatest(F.abs(left), F.abs(right))
    return F.when(left.isNull() & right.isNull(), True).when(
        left.isNull() | right.isNull(), False
    ).otherwise(close | (left == right))


def report_consistency_check(transactions: DataFrame, logs: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per check: check_name, left_value, right_value, agrees.

    * sales_product_vs_total: sum of product_summary total_sales vs sales_total
    * sales_category_vs_total: sum of category_sales total_sales vs sales_total
    * requests_hourly_vs_endpoint: hourly request_count total vs endpoint_stats'
    * errors_hourly_vs_endpoint: the same for error_count
    * valid_movies_director: director_stats movie_count total vs movie_totals valid_movies
    """
    product = S.product_summary(transactions)
    category = S.category_sales_unordered(transactions)
    total = S.sales_total(transactions)
    hourly = L.hourly_summary(logs)
    endpoint = L.endpoint_stats_unordered(logs)
    director = M.director_stats(M.valid_movies(movies))
    totals = M.movie_totals(movies)
    total_sales, total_movies = F.first("total_sales"), F.first("valid_movies")
    parts = [
        _measures(product, ("sales_product_vs_total", "left", F.sum("total_sales"))),
        _measures(category, ("sales_category_vs_total", "left", F.sum("total_sales"))),
        _measures(total, ("sales_product_vs_total", "right", total_sales), ("sales_category_vs_total", "right", total_sales)),
        *(
            _measures(report, ("requests_hourly_vs_endpoint", side, F.sum("request_count")), ("errors_hourly_vs_endpoint", side, F.sum("error_count")))
            for side, report in (("left", hourly), ("right", endpoint))
        ),
        _measures(director, ("valid_movies_director", "left", F.sum("movie_count"))),
        _measures(totals, ("valid_movies_director", "right", total_movies)),
    ]
    sides = parts[0]
    for p in parts[1:]:
        sides = sides.unionByName(p)
    pivot = sides.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "left", F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("value"))).alias("right_value"),
    )
    ok = agrees(F.col("left_value"), F.col("right_value"))
    failed = F.concat(F.lit("report check failed: "), F.col("check_name"))
    return pivot.select(
        "check_name",
        "left_value",
        "right_value",
        F.when(ok, F.lit(True)).otherwise(F.raise_error(failed)).cast("boolean").alias("agrees"),
    ).orderBy("check_name")
