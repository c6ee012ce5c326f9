"""Streaming reports: the stream's final result equals the batch report, a query stopped
part way resumes from its checkpoint without losing or double-counting rows, repeated
lines are written once, and windows close after the lateness allowance."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

from conftest import rows_of, same_rows

from tallyworks.operators import logs as L
from tallyworks.operators import sales as S
from tallyworks.plans import over_tables as Q
from tallyworks.schemas import DATASETS, LOGS
from tallyworks.streaming import reports as R


def split_into_files(df, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files and return their paths, in order."""
    folder = tempfile.mkdtemp(prefix="parts-")
    df.repartition(parts).write.mode("overwrite").parquet(os.path.join(folder, "all"))
    return sorted(
        os.path.join(folder, "all", f) for f in os.listdir(os.path.join(folder, "all")) if f.endswith(".parquet")
    )


def land(files: list[str], source: str) -> None:
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def test_hourly_stream_resumes_without_loss_or_double_count(spark, odd):
    logs = Q.logs(spark, odd)
    files = split_into_files(logs, 4)
    work = tempfile.mkdtemp(prefix="stream-")
    source, out, cp = (os.path.join(work, d) for d in ("source", "changes", "checkpoint"))
    os.makedirs(source)

    land(files[:2], source)
    stream = R.file_stream(spark, source, LOGS, max_files_per_trigger=1)
    first = R.hourly_stats_stream(spark, stream, out, cp)
    assert first.count() > 0

    land(files[2:], source)
    stream = R.file_stream(spark, source, LOGS, max_files_per_trigger=1)
    final = R.hourly_stats_stream(spark, stream, out, cp)
    assert same_rows(rows_of(final), rows_of(L.hourly_stats_unordered(logs)))
    batches = [d for d in os.listdir(out) if d.startswith("batch_id=")]
    assert len(batches) == 4


def test_product_and_endpoint_streams_equal_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    t = Q.transactions(spark, odd)
    source = os.path.join(work, "purchases")
    os.makedirs(source)
    land(split_into_files(t, 3), source)
    stream = R.file_stream(spark, source, DATASETS["transactions"], max_files_per_trigger=1)
    got = R.product_sales_stream(spark, stream, os.path.join(work, "p"), os.path.join(work, "pc"))
    assert same_rows(rows_of(got), rows_of(S.product_sales_unordered(t)))

    logs = Q.logs(spark, odd)
    source = os.path.join(work, "logs")
    os.makedirs(source)
    land(split_into_files(logs, 3), source)
    stream = R.file_stream(spark, source, LOGS, max_files_per_trigger=2)
    got = R.endpoint_stats_stream(spark, stream, os.path.join(work, "e"), os.path.join(work, "ec"))
    assert same_rows(rows_of(got), rows_of(L.endpoint_stats_unordered(logs)))


def test_dedup_stream_writes_each_row_once_across_restarts(spark, odd):
    logs = Q.logs(spark, odd)
    files = split_into_files(logs, 3)
    work = tempfile.mkdtemp(prefix="dedup-")
    source, out, cp = (os.path.join(work, d) for d in ("source", "rows", "checkpoint"))
    os.makedirs(source)
    land(files[:1], source)
    R.log_stream_dedup(spark, R.file_stream(spark, source, LOGS), out, cp)
    land(files[1:], source)
    # Re-send the first file under a new name: every line in it is a repeat.
    shutil.copy(files[0], os.path.join(source, "resent.parquet"))
    got = R.log_stream_dedup(spark, R.file_stream(spark, source, LOGS), out, cp)
    assert same_rows(rows_of(got), rows_of(logs.distinct()))
    assert got.count() == logs.distinct().count()


def t(h: int, m: int) -> datetime:
    return datetime(2024, 1, 1, h, m)


def test_windows_close_and_late_rows_are_dropped(spark):
    work = tempfile.mkdtemp(prefix="windows-")
    source, out, cp = (os.path.join(work, d) for d in ("source", "windows", "checkpoint"))
    os.makedirs(source)

    def batch(name, rows):
        df = spark.createDataFrame(rows, LOGS)
        df.coalesce(1).write.parquet(os.path.join(work, name))
        land([os.path.join(work, name, f) for f in os.listdir(os.path.join(work, name)) if f.endswith(".parquet")], source)

    def row(i, ts, status):
        return (i, ts, "/a", "GET", status, 0.1, "ua", "10.0.0.1")

    batch("b1", [row(1, t(10, 1), 500), row(2, t(10, 2), 200), row(3, t(10, 7), 404)])
    R.windowed_error_stream(spark, R.file_stream(spark, source, LOGS), out, cp, lateness="1 hour")
    batch("b2", [row(4, t(12, 0), 500)])
    R.windowed_error_stream(spark, R.file_stream(spark, source, LOGS), out, cp, lateness="1 hour")
    # Made-up late row for the 10:00 window, which the 11:00 watermark has closed.
    batch("b3", [row(5, t(10, 3), 500)])
    got = R.windowed_error_stream(spark, R.file_stream(spark, source, LOGS), out, cp, lateness="1 hour")
    assert sorted(tuple(r) for r in got.collect()) == [
        (t(10, 0), t(10, 5), 2, 1),
        (t(10, 5), t(10, 10), 1, 1),
    ]


def test_dedup_within_a_delay_bounds_state_and_keeps_distinct_rows(spark, odd):
    logs = Q.logs(spark, odd)
    work = tempfile.mkdtemp(prefix="dedup-within-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    land(split_into_files(logs, 2), source)
    got = R.log_stream_dedup(
        spark, R.file_stream(spark, source, LOGS), os.path.join(work, "rows"), os.path.join(work, "cp"), within="7 days"
    )
    assert same_rows(rows_of(got), rows_of(logs.distinct()))


def test_a_stored_table_streams_as_a_file_and_as_a_folder(spark, odd):
    """And a stream given the same progress folder goes on where it stopped."""
    root = tempfile.mkdtemp(prefix="stream-table-")
    logs = spark.read.parquet(f"{odd}/access_logs.parquet")
    logs.repartition(3).write.parquet(f"{root}/access_logs.parquet")
    want = rows_of(Q.hourly_stats_stream(spark, odd))
    assert want and same_rows(rows_of(Q.hourly_stats_stream(spark, root, f"{root}/progress")), want)
    logs.limit(100).write.mode("append").parquet(f"{root}/access_logs.parquet")
    resumed = Q.hourly_stats_stream(spark, root, f"{root}/progress")
    assert resumed.agg({"request_count": "sum"}).first()[0] == logs.where("log_id IS NOT NULL").count() + logs.limit(100).where("log_id IS NOT NULL").count()
