"""Sessions without a purchase, from two streams whose files arrive in any order."""

import os
import shutil
from datetime import timedelta

import pytest
from conftest import duck, rows_of, same_rows, sql_rows, tables_dir

from tallyworks.plans import over_tables as Q
from tallyworks.streaming.reports import file_stream
from tallyworks.streaming.unsold import UNSOLD_SESSIONS_SQL, unsold_sessions_stream


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_against_sql(spark, name):
    folder = tables_dir(name)
    assert same_rows(rows_of(Q.unsold_sessions_stream(spark, folder)), sql_rows(duck(folder), UNSOLD_SESSIONS_SQL))


def test_parts_that_arrive_in_any_order(spark, tmp_path):
    folder = tables_dir("odd")
    tables = {"sessions": Q.sessions(spark, folder), "purchases": Q.transactions(spark, folder)}
    parts = {}
    for name, table in tables.items():
        table.repartition(2).write.parquet(f"{tmp_path}/all/{name}")
        os.makedirs(tmp_path / name)
        parts[name] = sorted(f for f in os.listdir(tmp_path / "all" / name) if f.endswith(".parquet"))

    def run(complete):
        streams = (file_stream(spark, f"{tmp_path}/{name}", table.schema) for name, table in tables.items())
        return rows_of(unsold_sessions_stream(spark, *streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint", complete))

    def arrive(name):
        part = parts[name].pop()
        shutil.copy(tmp_path / "all" / name / part, tmp_path / name / part)

    arrive("sessions")
    assert run(False) == []  # no purchase has arrived yet, so none can be missing
    arrive("purchases")
    run(False)
    arrive("purchases")
    arrive("sessions")
    early, final = run(False), run(True)
    newest = max(r.timestamp for r in tables["sessions"].select("timestamp").collect())
    assert same_rows(final, sql_rows(duck(folder), UNSOLD_SESSIONS_SQL))
    assert set(early) < set(final) and all(r[2] + timedelta(hours=24) < newest for r in early)
