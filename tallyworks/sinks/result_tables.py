"""Result tables: where jobs publish reports for browsing and charts.

Two kinds of destination share one interface:

* :class:`JdbcResultTables` writes to a database through Spark's JDBC source. Executors
  write in parallel; reads can be split on a numeric column.
* :class:`ParquetResultTables` keeps each table as Parquet folders under a root, for
  deployments without a database.

``replace_table`` drops and recreates a table with the frame's own columns (the batch
jobs' behaviour). ``replace_rows`` keeps the table's definition: rows are first conformed
to it and checked, so a bad row fails the job before anything is written, and readers see
either all earlier rows or all new ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.conform import assert_conforms, conform_to_table
from tallyworks.operators.tables import check_limit, check_table_name


class ParquetResultTables:
    """Result tables kept as Parquet folders ``<root>/<table>/<version>``.

    A new version is written beside the old one. It counts once a commit names it: one small
    file in a folder of its own under ``<root>/commits``, which appears whole or not at all.
    One commit may name several tables, which then change together. Until it is there, and if
    a write fails, readers see the earlier rows. Of commits at the same time, each claims a number
    of its own, and the highest counts. Old versions stay, as readers may still use
    them; whoever runs the store may delete those that no commit names last.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _current(self, spark: SparkSession) -> DataFrame | None:
        try:
            commits = spark.read.parquet(f"{self.root}/commits/*")
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        return commits.groupBy("table").agg(F.max(F.struct("number", "version")).alias("last"))

    def _claimed(self, spark: SparkSession, number: int) -> int:
        """The first number from ``number`` on that no other commit has, now taken by an empty file."""
        jvm = spark.sparkContext._jvm
        while True:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/numbers/{number}")
            files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            try:
                files.create(path, False).close()
                return number
            except Py4JJavaError:
                if not files.exists(path):
                    raise
                number += 1

    def location(self, spark: SparkSession, table: str) -> str | None:
        """The folder that holds the table's rows now; None if it was never published."""
        current = self._current(spark)
        row = current and current.where(F.col("table") == check_table_name(table)).first()
        return f"{self.root}/{table}/{row['last']['version']}" if row else None

    def replace_together(self, frames: Mapping[str, DataFrame]) -> None:
        """Replace all given tables in one commit, each with its frame's own columns."""
        spark = next(iter(frames.values())).sparkSession
        version = uuid.uuid4().hex
        for table, df in frames.items():
            df.write.parquet(f"{self.root}/{check_table_name(table)}/{version}")
        current = self._current(spark)
        number = self._claimed(spark, (current.agg(F.max("last.number")).first()[0] if current else 0) + 1)
        rows = spark.createDataFrame([(number, table, version) for table in frames], "number long, table string, version string")
        rows.coalesce(1).write.parquet(f"{self.root}/commits/{version}")

    def replace_table(self, df: DataFrame, table: str) -> None:
        self.replace_together({table: df})

    def replace_rows(self, df: DataFrame, table: str) -> None:
        rows = conform_to_table(df, check_table_name(table))
        assert_conforms(df, table)
        self.replace_together({table: rows})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        location = self.location(spark, table)
        if location is None:
            raise FileNotFoundError(f"result table {table} was never published")
        return spark.read.parquet(location)


def swap_rows(connection: JavaObject, table: str, staging: str, columns: list[str]) -> None:
    """Put the rows of ``staging`` in place of those of ``table`` in one transaction, then drop ``staging``.

    If that fails, ``table`` keeps its rows. Columns that ``staging`` lacks get their defaults.
    """
    listed = ", ".join(map(check_table_name, columns))
    statement = connection.createStatement()
    connection.setAutoCommit(False)
    try:
        statement.executeUpdate(f"DELETE FROM {table}")
        statement.executeUpdate(f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)
        statement.executeUpdate(f"DROP TABLE {staging}")


class JdbcResultTables:
    """Result tables in a database reached through JDBC; connection settings come from
    the caller, never from the code."""

    def __init__(self, url: str, properties: Mapping[str, str], batch_size: int = 1000):
        self.url = url
        self.properties = dict(properties)
        self.batch_size = batch_size

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop and recreate ``table`` with the frame's schema."""
        (
            df.write.mode("overwrite")
            .option("batchsize", self.batch_size)
            .jdbc(self.url, check_table_name(table), properties=self.properties)
        )

    def replace_rows(self, df: DataFrame, table: str) -> None:
        """Replace all rows by ``df`` conformed to the table, in one transaction, keeping its DDL.

        Executors fill a staging table first, which nobody reads; then the database itself moves
        the rows. The connection for that is opened by Spark's driver, so the JDBC driver must be
        on its class path.
        """
        table = check_table_name(table)
        rows = conform_to_table(df, table)
        assert_conforms(df, table)
        staging = check_table_name(f"{table}_{uuid.uuid4().hex[:12]}")
        rows.write.mode("errorifexists").option("batchsize", self.batch_size).jdbc(self.url, staging, properties=self.properties)
        connection = self._connection(df.sparkSession)
        try:
            swap_rows(connection, table, staging, rows.columns)
        finally:
            connection.close()

    def _connection(self, spark: SparkSession) -> JavaObject:
        jvm = spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for key, value in self.properties.items():
            settings.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, settings)

    def read(
        self,
        spark: SparkSession,
        table: str,
        column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Load a table; with ``column`` and bounds, Spark reads ``num_partitions`` ranges
        in parallel instead of one query."""
        table = check_table_name(table)
        if column is None:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        return spark.read.jdbc(
            self.url,
            table,
            column=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=check_limit(num_partitions),
            properties=self.properties,
        )
