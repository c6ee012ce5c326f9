"""Chart series: a report of any size reduced to the few label/value pairs a chart draws.

Each series is a top-k (sort next to limit), so at most ``n`` rows per task reach the final
merge; the position column is then numbered over those ``n`` rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Prefix of the generated name of a pie slice that has no label ("item" in the UI's language).
PIE_NAME_PREFIX = "项目"


def _default_label(df: DataFrame) -> str:
    return df.columns[0]


def _default_value(df: DataFrame) -> str:
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType) and f.name != "id":
            return f.name
    raise ValueError("no numeric column to chart")


def _first_rows(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 0 in ``position``."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("int")
    )


def bar_series(
    df: DataFrame,
    order_by: Sequence[str | Column],
    label: str | None = None,
    value: str | None = None,
    n: int = 20,
) -> DataFrame:
    """``position, label, value`` for the first ``n`` rows. A missing label becomes ''
    and a missing value 0; a label of '0' or a value of 0 stays as it is."""
    label = label or _default_label(df)
    value = value or _default_value(df)
    return _first_rows(df, order_by, n).select(
        "position",
        F.coalesce(F.col(label).cast("string"), F.lit("")).alias("label"),
        F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"),
    ).orderBy("position")


def line_series(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str | None = None,
    n: int = 20,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``position, *keep, value`` for the first ``n`` rows; a missing value becomes 0."""
    value = value or _default_value(df)
    v = F.col(value)
    zero = F.lit(0).cast(df.schema[value].dataType)
    return _first_rows(df, order_by, n).select(
        "position", *keep, F.coalesce(v, zero).alias("value")
    ).orderBy("position")


def pie_series(
    df: DataFrame,
    order_by: Sequence[str | Column],
    label: str | None = None,
    value: str | None = None,
    n: int = 10,
) -> DataFrame:
    """``position, name, value`` for the first ``n`` rows. A missing name becomes the
    item prefix followed by the position; a missing value becomes 0."""
    label = label or _default_label(df)
    value = value or _default_value(df)
    return _first_rows(df, order_by, n).select(
        "position",
        F.coalesce(
            F.col(label).cast("string"),
            F.concat(F.lit(PIE_NAME_PREFIX), F.col("position").cast("string")),
        ).alias("name"),
        F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"),
    ).orderBy("position")
