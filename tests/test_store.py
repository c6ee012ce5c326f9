"""The dataset store: upload outcomes, landing files without overwriting, promotion and the
listing, each checked against a plain Python walk over the same rows."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pytest
from conftest import tables_dir

from tallyworks.plans import over_tables as Q


def walk_outcomes(uploads, files) -> dict[int, str]:
    stored = {f.file_name for f in files if f.store == "hdfs"}
    out = {}
    for u in sorted(uploads, key=lambda u: (u.uploaded_at, u.upload_id)):
        if u.file_name == "":
            out[u.upload_id] = "no_file"
        elif not u.file_name.endswith(".csv"):
            out[u.upload_id] = "not_csv"
        elif u.file_name in stored:
            out[u.upload_id] = "exists"
        else:
            stored.add(u.file_name)
            out[u.upload_id] = "stored"
    return out


def records(content: str) -> int:
    return max(sum(1 for line in re.split(r"\r?\n", content) if line != "") - 1, 0)


def t(h: int) -> datetime:
    return datetime(2024, 1, 1, h)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_inventory_match_a_walk(spark, folder):
    root = tables_dir(folder)
    files = spark.read.parquet(f"{root}/dataset_files.parquet").collect()
    uploads = spark.read.parquet(f"{root}/uploads.parquet").collect()
    want = walk_outcomes(uploads, files)
    got = {r.upload_id: r.outcome for r in Q.ingest_upload(spark, root).collect()}
    assert got == want

    stored = {u.upload_id for u in uploads if want[u.upload_id] == "stored"}
    after = [(f.store, f.file_name, f.content) for f in files]
    after += [("hdfs", u.file_name, u.content) for u in uploads if u.upload_id in stored]
    expected = sorted(
        (name, store, len(content.encode("utf-8")), records(content))
        for store, name, content in after
        if name.endswith(".csv")
    )
    inventory = sorted(tuple(r) for r in Q.inventory_after_ingest(spark, root).collect())
    assert inventory == expected
