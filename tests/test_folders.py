"""Dataset stores kept as folders: listing with exact counts, fallback reads with
promotion, and landing uploads without overwriting. Files are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tallyworks.sources import folders as D


@pytest.fixture()
def stores():
    base = tempfile.mkdtemp(prefix="stores-")
    primary, fallback = os.path.join(base, "hdfs"), os.path.join(base, "local")
    os.makedirs(primary)
    os.makedirs(fallback)
    files = {
        (primary, "movies_metadata.csv"): "id,title\r\n1,A\r\n\r\n2,B\r\n",
        (fallback, "movies_metadata.csv"): "id,title\n9,Z\n",
        (fallback, "user_behavior.csv"): "\ufeffsession_id,user_id\n1,2\n3,4\n5,6\n",
        (fallback, "notes.txt"): "not a dataset\n",
        (fallback, "header_only.csv"): "id,title\n",
    }
    for (folder, name), text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    sizes = {(("hdfs" if folder == primary else "local"), name): len(text.encode()) for (folder, name), text in files.items()}
    return {"hdfs": primary, "local": fallback}, sizes


def test_inventory_counts_rows_per_store(spark, stores):
    roots, sizes = stores
    got = sorted(tuple(r) for r in D.folder_inventory(spark, roots).collect())
    assert got == [
        ("header_only.csv", "local", sizes[("local", "header_only.csv")], 0),
        ("movies_metadata.csv", "hdfs", sizes[("hdfs", "movies_metadata.csv")], 2),
        ("movies_metadata.csv", "local", sizes[("local", "movies_metadata.csv")], 1),
        ("user_behavior.csv", "local", sizes[("local", "user_behavior.csv")], 3),
    ]


def test_fallback_read_promotes_and_never_overwrites(spark, stores):
    stores, _ = stores
    order = [("hdfs", stores["hdfs"]), ("local", stores["local"])]
    store, df = D.read_with_fallback(spark, "movies_metadata.csv", order)
    assert store == "hdfs" and sorted(r.id for r in df.collect()) == ["1", "2"]

    store, df = D.read_with_fallback(spark, "user_behavior.csv", order)
    assert store == "local" and df.count() == 3
    promoted = dict(((r.name, r.source), r.records) for r in D.folder_inventory(spark, stores).collect())
    assert promoted[("user_behavior.csv", "hdfs")] == 3

    landed = [os.path.join(d, f) for d, _, names in os.walk(os.path.join(stores["hdfs"], "user_behavior.csv")) for f in names if f.startswith("part-")]
    with open(landed[0], "rb") as copy, open(os.path.join(stores["local"], "user_behavior.csv"), "rb") as source:
        assert len(landed) == 1 and copy.read() == source.read().removeprefix(b"\xef\xbb\xbf")

    with pytest.raises(AnalysisException):
        D.ingest_csv(spark, os.path.join(stores["local"], "movies_metadata.csv"), stores["hdfs"], "movies_metadata.csv")
    with pytest.raises(ValueError):
        D.ingest_csv(spark, os.path.join(stores["local"], "notes.txt"), stores["hdfs"], "notes.txt")
    with pytest.raises(FileNotFoundError):
        D.read_with_fallback(spark, "log_analysis.csv", order)
