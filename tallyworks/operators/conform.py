"""Coerce report rows to a result table's column types and limits before loading.

Decimals are rounded half away from zero (NaN becomes null), integers narrowed, and every
NOT NULL, text-length and range limit is checked. A violation raises inside the Spark job
(``raise_error``), so a conformed frame can never be loaded partially: collecting or
writing it fails as a whole. :func:`assert_conforms` runs the same checks as one
aggregation before any row is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tallyworks.schemas import RESULT_TABLES, ResultColumn
from tallyworks.workspace import stage


def _converted(c: ResultColumn, source_type) -> Column:
    v = F.col(c.name)
    if isinstance(source_type, (DoubleType, FloatType)):
        v = F.when(~F.isnan(v), v)
    if isinstance(c.data_type, DecimalType):
        return v.try_cast(c.data_type)
    if source_type != c.data_type:
        return v.try_cast(c.data_type)
    return v


def _problem(c: ResultColumn, table: str, source_type) -> Column:
    """A message describing why the row breaks column ``c``, or null if it fits."""
    v = F.col(c.name)
    conv = _converted(c, source_type)
    present = v.isNotNull()
    if isinstance(source_type, (DoubleType, FloatType)):
        present = present & ~F.isnan(v)
    where = f"{table}.{c.name}"
    problem = F.when(present & conv.isNull(), F.lit(f"{where}: value does not fit {c.data_type.simpleString()}"))
    if not c.nullable:
        problem = problem.when(conv.isNull(), F.lit(f"{where}: NOT NULL column is null"))
    if c.max_length is not None:
        problem = problem.when(
            F.length(v) > c.max_length, F.lit(f"{where}: longer than {c.max_length} characters")
        )
    return problem


def table_columns(table: str) -> tuple[ResultColumn, ...]:
    """The definition of a known result table; an unknown name raises ValueError."""
    if table not in RESULT_TABLES:
        raise ValueError(f"no definition for result table {table!r}")
    return RESULT_TABLES[table]


def conform_to_table(df: DataFrame, table: str, columns: Sequence[ResultColumn] | None = None) -> DataFrame:
    """``df``'s columns converted to the result table's types, in the table's order.

    Any row the table would refuse makes the job fail with a message naming the column.
    """
    columns = tuple(columns or table_columns(table))
    out = []
    for c in columns:
        source_type = df.schema[c.name].dataType
        problem = _problem(c, table, source_type)
        value = _converted(c, source_type)
        out.append(F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(value).cast(c.data_type).alias(c.name))
    return df.select(*out)


def refusal(df: DataFrame, table: str) -> Column:
    """Why ``table`` would refuse a row of ``df``; null for a row that fits."""
    return F.coalesce(*(_problem(c, table, df.schema[c.name].dataType) for c in table_columns(table)), F.lit(None).cast("string"))


def conform_checked(report: DataFrame, table: str) -> DataFrame:
    """``report`` conformed to ``table`` after a check of every row; a bad row raises here.

    The report is computed once, and so is what is returned of it.
    """
    report = stage(report.sparkSession, report, f"conform-{table}")
    assert_conforms(report, table)
    return conform_to_table(report, table)


def assert_conforms(df: DataFrame, table: str, columns: Sequence[ResultColumn] | None = None) -> None:
    """Check every row against the table's limits in one aggregation; raise on the first
    problem found, before anything is written."""
    columns = tuple(columns or table_columns(table))
    problems = [_problem(c, table, df.schema[c.name].dataType) for c in columns]
    first = F.coalesce(*problems) if len(problems) > 1 else problems[0]
    found = df.select(first.alias("problem")).filter(F.col("problem").isNotNull()).limit(1).collect()
    if found:
        raise ValueError(found[0]["problem"])


def conform_movie_rows(export: DataFrame) -> DataFrame:
    """The movie export conformed to the movies_metadata table."""
    return conform_to_table(export, "movies_metadata")


def conform_sales_rows(summary: DataFrame) -> DataFrame:
    """The product summary conformed to the ecommerce_transactions_agg table."""
    return conform_to_table(summary, "ecommerce_transactions_agg")


def conform_user_rows(summary: DataFrame) -> DataFrame:
    """The per-user summary conformed to the user_behavior_agg table (a null user fails)."""
    return conform_to_table(summary, "user_behavior_agg")


def conform_log_rows(hourly: DataFrame) -> DataFrame:
    """The hourly summary conformed to the log_analysis_agg table (hour as an integer)."""
    return conform_to_table(hourly, "log_analysis_agg")
