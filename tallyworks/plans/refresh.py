"""The nightly refresh of all published reports in one commit."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.conform import conform_to_table, refusal
from tallyworks.sinks.result_tables import ParquetResultTables
from tallyworks.workspace import stage


def refresh_result_tables(reports: Mapping[str, DataFrame], tables: ParquetResultTables, rejects: str) -> DataFrame:
    """Load each report into the result table it is named for, all in one commit.

    Rows that a table refuses are written to ``<rejects>/<table>`` with their reason instead, in
    a folder for each run, which reads as a column named run.
    Returns result_table, loaded_count and rejected_count. If anything fails before the
    commit, every table keeps its earlier rows, and the refresh can simply run again.
    """
    spark = next(iter(reports.values())).sparkSession
    loaded, counts, run = {}, [], uuid.uuid4().hex
    for table, report in reports.items():
        judged = stage(spark, report.withColumn("refused_because", refusal(report, table)), f"refresh-{table}")
        refused = judged.where("refused_because IS NOT NULL")
        refused.write.parquet(f"{rejects.rstrip('/')}/{table}/run={run}")
        loaded[table] = conform_to_table(judged.where("refused_because IS NULL"), table)
        counts.append(judged.agg(F.lit(table).alias("result_table"), F.expr("count_if(refused_because IS NULL) AS loaded_count"), F.count("refused_because").alias("rejected_count")))
    tables.replace_together(loaded)
    summary = counts[0]
    for other in counts[1:]:
        summary = summary.unionByName(other)
    return summary
