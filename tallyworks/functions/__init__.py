"""Reusable column expressions."""

from tallyworks.functions.measures import (
    error_count,
    hour_of_day,
    is_error,
    is_success,
    mean,
    ratio,
    success_count,
    valid_rating,
)

__all__ = [
    "error_count",
    "hour_of_day",
    "is_error",
    "is_success",
    "mean",
    "ratio",
    "success_count",
    "valid_rating",
]
