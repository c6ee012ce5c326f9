"""Dataset registry and result-table definitions.

The four dataset kinds have fixed column names and types. Inputs are always bound to these
by column *name* (never by position), so a reordered file or table is read correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MOVIES = StructType(
    [
        StructField("id", LongType()),
        StructField("title", StringType()),
        StructField("genre", StringType()),
        StructField("year", IntegerType()),
        StructField("rating", DoubleType()),
        StructField("votes", LongType()),
        StructField("director", StringType()),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)

SESSIONS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("user_id", LongType()),
        StructField("session_duration_seconds", IntegerType()),
        StructField("page_views", IntegerType()),
        StructField("clicks", IntegerType()),
        StructField("device_type", StringType()),
        StructField("browser", StringType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)

# The declared log schema: every field nullable, response time as double.
LOGS = StructType(
    [
        StructField("log_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("endpoint", StringType()),
        StructField("method", StringType()),
        StructField("status_code", IntegerType()),
        StructField("response_time_seconds", DoubleType()),
        StructField("user_agent", StringType()),
        StructField("ip_address", StringType()),
    ]
)

# A dataset store: one row per stored file, the whole file as text.
DATASET_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("store", StringType()),
        StructField("file_name", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

DATASETS: dict[str, StructType] = {
    "movies": MOVIES,
    "transactions": TRANSACTIONS,
    "sessions": SESSIONS,
    "logs": LOGS,
}

# Table names of the four datasets in a folder of input tables.
TABLE_NAMES: dict[str, str] = {
    "movies": "movies",
    "transactions": "shop_transactions",
    "sessions": "user_sessions",
    "logs": "access_logs",
}

# Command-line dataset kinds and the file-name prefix of each kind in a dataset store.
KIND_ALIASES: dict[str, str] = {
    "movie": "movies",
    "ecommerce": "transactions",
    "user": "sessions",
    "log": "logs",
}
FILE_PREFIXES: dict[str, str] = {
    "movies": "movies",
    "transactions": "ecommerce_transactions",
    "sessions": "user_behavior",
    "logs": "log_analysis",
}


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name and cast them to its types.

    Names match case-insensitively (Spark's default resolution). A column absent from
    ``df`` becomes null; extra columns are dropped. Values that do not convert become
    null (``try_cast``) instead of failing the job.
    """
    present = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        current = df.schema[src].dataType
        col = F.col(f"`{src}`")
        if current != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class ResultColumn:
    """One column of a result table: its type, whether it may be null, and a text limit."""

    name: str
    data_type: DataType
    nullable: bool = True
    max_length: int | None = None


def _varchar(name: str, n: int) -> ResultColumn:
    return ResultColumn(name, StringType(), True, n)


# Result tables that jobs load into. The database fills a surrogate id and a load time.
RESULT_TABLES: dict[str, tuple[ResultColumn, ...]] = {
    "movies_metadata": (
        ResultColumn("movie_id", LongType(), nullable=False),
        _varchar("title", 255),
        _varchar("genre", 100),
        ResultColumn("year", IntegerType()),
        ResultColumn("rating", DecimalType(3, 1)),
        ResultColumn("votes", IntegerType()),
        _varchar("director", 255),
    ),
    "ecommerce_transactions_agg": (
        ResultColumn("product_id", LongType(), nullable=False),
        _varchar("product_name", 255),
        _varchar("category", 100),
        ResultColumn("total_sales", DecimalType(12, 2)),
        ResultColumn("transaction_count", IntegerType()),
        ResultColumn("avg_price", DecimalType(10, 2)),
    ),
    "user_behavior_agg": (
        ResultColumn("user_id", LongType(), nullable=False),
        ResultColumn("session_count", IntegerType()),
        ResultColumn("total_duration_seconds", IntegerType()),
        ResultColumn("avg_session_duration", DecimalType(10, 2)),
    ),
    "log_analysis_agg": (
        ResultColumn("hour", IntegerType()),
        ResultColumn("request_count", IntegerType()),
        ResultColumn("error_count", IntegerType()),
        ResultColumn("avg_response_time", DecimalType(10, 2)),
    ),
}
