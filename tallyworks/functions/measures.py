"""Column expressions shared by the reports, each defined once.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of a valid movie rating.
RATING_LOW = 0.0
RATING_HIGH = 10.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp as written; different days share a bucket."""
    return F.hour(col(ts))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_error(status: str | Column = "status_code") -> Column:
    """A request failed: status 400 or above. A null status is not an error."""
    return F.coalesce(col(status) >= 400, F.lit(False))


def is_success(status: str | Column = "status_code") -> Column:
    """A request succeeded: status exactly 200 (201 and null are not successes)."""
    return F.coalesce(col(status) == 200, F.lit(False))


def error_count(status: str | Column = "status_code") -> Column:
    return F.count_if(is_error(status))


def success_count(status: str | Column = "status_code") -> Column:
    return F.count_if(is_success(status))


def valid_rating(rating: str | Column = "rating", low: float = RATING_LOW, high: float = RATING_HIGH) -> Column:
    """Rating present, not NaN and within ``low..high`` inclusive.

    Never null (a null rating fails ``isNotNull`` and ``isnan(null)`` is false), and kept
    free of wrappers so the bounds are pushed into the Parquet scan.
    """
    r = col(rating)
    return r.isNotNull() & ~F.isnan(r) & r.between(low, high)


def mean(c: str | Column) -> Column:
    """Mean of the non-null values as a double; null when there are none."""
    return F.avg(col(c).cast("double"))
