"""Running a function over batches of rows that hold whole texts or other large values."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows that go to Python at a time. Texts can be long, so Spark's default of 10,000 is too many.
BATCH_ROWS = 500


def _released(batches: Iterator[pa.RecordBatch], function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """``function(batches)``; then Arrow's free memory goes back, as workers live on between tasks."""
    yield from function(batches)
    pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)`` with batches of at most BATCH_ROWS rows.

    Spark takes the size from the session when a query starts, so it stays set there.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(partial(_released, function=function), schema)
