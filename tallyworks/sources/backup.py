"""One-file backups of the dataset stores.

A backup is a single CSV file that holds every stored file whole, line breaks included, in a
quoted field. It is written as a stream by one task, as one file has one writer, and read back
by as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import read_csv_typed


def back_up_store(files: DataFrame, path: str) -> None:
    """Writes ``files`` to the new folder ``path``, as one CSV file with a header and all fields quoted."""
    options = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    files.coalesce(1).write.options(**options).csv(path)


def restore_store(spark: SparkSession, path: str) -> DataFrame:
    """The files of a backup, each field as it was."""
    return read_csv_typed(spark, path, spark.createDataFrame([], "file_id long, store string, file_name string, modified_at timestamp_ntz, content string").schema)
