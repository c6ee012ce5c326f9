"""Bursts of errors from a stream: late rows join bursts, and a stopped stream goes on."""

import os
import shutil

import pytest
from conftest import duck, rows_of, same_rows, sql_rows, tables_dir

from tallyworks.plans import over_tables as Q
from tallyworks.streaming.bursts import ERROR_BURSTS_SQL, error_bursts_stream
from tallyworks.streaming.reports import file_stream


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_against_sql(spark, name):
    folder = tables_dir(name)
    assert same_rows(rows_of(Q.error_bursts_stream(spark, folder)), sql_rows(duck(folder), ERROR_BURSTS_SQL))


def test_parts_that_arrive_in_any_order(spark, tmp_path):
    folder = tables_dir("odd")
    logs = Q.logs(spark, folder)
    logs.repartition(3).write.parquet(f"{tmp_path}/all")
    files = sorted(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    os.makedirs(tmp_path / "source")
    counts = []
    for name in files:
        shutil.copy(tmp_path / "all" / name, tmp_path / "source" / name)
        stream = file_stream(spark, str(tmp_path / "source"), logs.schema, max_files_per_trigger=1)
        counts.append(rows_of(error_bursts_stream(spark, stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")))
    quiet = file_stream(spark, str(tmp_path / "source"), logs.schema).where("status_code = 599")
    assert error_bursts_stream(spark, quiet, f"{tmp_path}/none", f"{tmp_path}/none-checkpoint").count() == 0
    assert same_rows(counts[-1], sql_rows(duck(folder), ERROR_BURSTS_SQL)) and len(counts[0]) < len(counts[-1])
