"""Streaming reports over appended Parquet files of logs or purchases.

Sources are folders that receive new Parquet files; each micro-batch reads the files that
arrived since the last one. Progress (which files were read, and the aggregation state) is
kept in a checkpoint folder, so a stopped query restarts where it left off, neither losing
nor double-counting rows.

Running aggregates (:func:`run_grouped_stream`) use update mode: each micro-batch emits
only the groups it changed, and ``foreachBatch`` writes them under ``batch_id=<n>`` in an
output folder. Re-running a batch after a failure overwrites the same folder, so the
output is idempotent. :func:`latest_groups` folds the change log to the current report
with one aggregation (the newest row of every group).

Deduplication and event-time windows write through Spark's file sink, whose commit log
makes the output exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.measures import is_error
from tallyworks.operators import logs as L
from tallyworks.operators import sales as S

WINDOW = "5 minutes"
DEFAULT_LATENESS = "1 hour"
EPOCH = "1970-01-01 00:00:00"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files appearing in ``folder``.

    ``name_glob`` keeps only matching file names; ``max_files_per_trigger`` caps how many
    new files one micro-batch takes (the rest wait for the next batch).
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows appended to the Parquet table at ``path``.

    Streams read folders. The last letter as a pattern lets ``path`` be one file as well as a
    folder of part files.
    """
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files_per_trigger=max_files_per_trigger)


def start_grouped_stream(
    aggregated: DataFrame,
    out: str,
    checkpoint: str,
    every: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start an aggregating stream that writes each micro-batch's changed groups to
    ``out/batch_id=<n>``.

    With ``every`` (for example "1 minute") the query keeps running and picks up new files
    on that schedule; without it, it processes everything available now and stops.
    """

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_grouped_stream(aggregated: DataFrame, out: str, checkpoint: str, query_name: str | None = None) -> None:
    """Run an aggregating stream over everything available now; returns when caught up."""
    start_grouped_stream(aggregated, out, checkpoint, query_name=query_name).awaitTermination()


def latest_groups(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current report from a change log written by :func:`run_grouped_stream`: for
    every group, its row from the newest batch that changed it."""
    values = [f.name for f in schema.fields if f.name not in keys]
    try:
        changes = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _grouped(
    spark: SparkSession,
    stream: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    out: str,
    checkpoint: str,
) -> DataFrame:
    aggregated = build(stream)
    run_grouped_stream(aggregated, out, checkpoint)
    return latest_groups(spark, out, keys, aggregated.schema)


def hourly_stats_stream(spark: SparkSession, logs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """The hour-of-day log report kept current over a log stream; late rows and repeats
    count whenever they arrive."""
    return _grouped(spark, logs, L.hourly_stats_unordered, ["hour"], out, checkpoint)


def endpoint_stats_stream(spark: SparkSession, logs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per (endpoint, method) request, latency and error figures over a log stream."""
    return _grouped(spark, logs, L.endpoint_stats_unordered, ["endpoint", "method"], out, checkpoint)


def product_sales_stream(spark: SparkSession, transactions: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per-product sales totals over a purchase stream."""
    return _grouped(spark, transactions, S.product_sales_unordered, list(S.PRODUCT_KEYS), out, checkpoint)


def log_stream_dedup(
    spark: SparkSession,
    logs: DataFrame,
    out: str,
    checkpoint: str,
    within: str | None = None,
) -> DataFrame:
    """Each distinct log row once: copies repeating every column (nulls equal) are dropped,
    rows sharing a log_id but differing elsewhere are all kept.

    Rows are written through the file sink; the deduplication state lives in the
    checkpoint, so a restart never re-emits a row already written. By default the state
    keeps every distinct row seen, which exact deduplication of arbitrarily late copies
    needs (a RocksDB state store keeps it on disk). With ``within`` (for example
    "1 day"), state is dropped once the event-time watermark passes that delay, bounding it
    on very large streams: copies re-sent later than that are written again.
    """
    if within:
        deduped = (
            logs.withColumn("_event_time", event_time("timestamp"))
            .withWatermark("_event_time", within)
            .dropDuplicatesWithinWatermark([c for c in logs.columns])
            .drop("_event_time")
        )
    else:
        deduped = logs.dropDuplicates()
    (
        deduped
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(logs.schema).parquet(out)


def event_time(ts: str = "timestamp") -> Column:
    """A zone-less timestamp as an event-time instant (its wall clock read as UTC), so
    watermarks and windows do not depend on the session time zone."""
    return F.timestamp_seconds(F.unix_timestamp(F.col(ts)))


def wall_clock(instant: Column) -> Column:
    """Back from an event-time instant to the zone-less timestamp it came from."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit(EPOCH).cast("timestamp_ntz"))


def windowed_errors(logs: DataFrame, lateness: str = DEFAULT_LATENESS, window: str = WINDOW) -> DataFrame:
    """Requests and errors per event-time window. A window closes once the watermark (the
    newest event time minus ``lateness``) passes its end; rows arriving for a closed
    window are dropped."""
    return (
        logs.withColumn("_event_time", event_time("timestamp"))
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("request_count"), F.count_if(is_error()).alias("error_count"))
        .select(
            wall_clock(F.col("w.start")).alias("window_start"),
            wall_clock(F.col("w.end")).alias("window_end"),
            "request_count",
            "error_count",
        )
    )


def windowed_error_stream(
    spark: SparkSession,
    logs: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Error counts per five-minute window, emitted once per window when it closes."""
    windows = windowed_errors(logs, lateness)
    (
        windows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(windows.schema).parquet(out)


# Aggregating streams by name: the report that builds them and the keys of their groups.
GROUPED = {
    "hourly_stats": (L.hourly_stats_unordered, ["hour"], "logs"),
    "endpoint_stats": (L.endpoint_stats_unordered, ["endpoint", "method"], "logs"),
    "product_sales": (S.product_sales_unordered, list(S.PRODUCT_KEYS), "transactions"),
}


def main(argv: list[str] | None = None) -> int:
    """Run one aggregating stream over a landing folder of Parquet files::

        python -m tallyworks.streaming.reports <hourly_stats|endpoint_stats|product_sales>
            <source folder> <output folder> <checkpoint folder> [--every "1 minute"]

    Without ``--every`` it catches up and stops; with it, it runs until stopped. The
    current report is the newest row of every group in the output folder
    (:func:`latest_groups`).
    """
    import argparse

    from tallyworks.schemas import DATASETS

    p = argparse.ArgumentParser(prog="tallyworks.streaming.reports")
    p.add_argument("report", choices=sorted(GROUPED))
    p.add_argument("source")
    p.add_argument("out")
    p.add_argument("checkpoint")
    p.add_argument("--every")
    p.add_argument("--max-files-per-trigger", type=int)
    args = p.parse_args(argv)
    build, _, kind = GROUPED[args.report]
    spark = (
        SparkSession.builder.appName(f"tallyworks-{args.report}-stream")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    stream = file_stream(spark, args.source, DATASETS[kind], max_files_per_trigger=args.max_files_per_trigger)
    start_grouped_stream(build(stream), args.out, args.checkpoint, every=args.every, query_name=args.report).awaitTermination()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
