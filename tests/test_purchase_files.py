"""Merging stored purchase files into the purchases table. All purchases and files are made up."""

from datetime import datetime

import pytest
from tallyworks.plans import purchases as P
from tallyworks.schemas import DATASETS
from tallyworks.sinks.result_tables import ParquetResultTables

HEADER = "transaction_id,user_id,product_id,product_name,category,quantity,price,total_amount,timestamp"
DAY = datetime(2026, 3, 1)
FILES = [
    (1, "hdfs", "ecommerce_transactions_a.csv", DAY, f"{HEADER}\n1,7,70,new a,c,1,2.0,2.0,2026-02-01 10:00:00\n5,7,70,first,c,1,1.0,1.0,\n5,7,70,last,,,,,\n"),
    (2, "local", "ecommerce_transactions_a.csv", datetime(2026, 4, 1), f"{HEADER}\n1,7,70,copy in the other store,c,1,2.0,2.0,\n"),
    (3, "local", "ecommerce_transactions_b.csv", DAY, "Product_ID,transaction_id,product_name\n71,1,newer file id\n72,,no id\n73,9,added\n"),
    (4, "hdfs", "ecommerce_transactions_c.csv", datetime(2026, 1, 1), f"{HEADER}\n9,1,1,older,c,1,1.0,1.0,\n"),
    (5, "hdfs", "user_behavior.csv", DAY, f"{HEADER}\n2,1,1,another kind of file,c,1,1.0,1.0,\n"),
]


def purchase(transaction, name):
    return (transaction, 1, 70, name, "c", 3, 1.5, 4.5, DAY)


def test_latest_row_replaces_whole_rows(spark, tmp_path):
    old = [purchase(1, "old"), purchase(1, "old repeat"), purchase(2, "stays"), purchase(2, "stays"), purchase(None, "no id stays")]
    table = spark.createDataFrame(old, DATASETS["transactions"])
    files = spark.createDataFrame(FILES, "file_id long, store string, file_name string, modified_at timestamp_ntz, content string")
    tables = ParquetResultTables(f"{tmp_path}/tables")
    merged = P.merge_purchase_files(table, files, tables, f"{tmp_path}/rejected")
    nothing = (None,) * 5
    want = old[2:] + [(1, None, 71, "newer file id", *nothing), (5, 7, 70, "last", *nothing), (9, None, 73, "added", *nothing)]
    key = repr
    assert sorted(map(tuple, merged.collect()), key=key) == sorted(want, key=key)
    assert [r.product_name for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == ["no id"]
    # Merged again into its own result, and file by file.
    again = P.merge_purchase_files(merged, files, tables, f"{tmp_path}/rejected")
    assert sorted(map(tuple, again.collect()), key=key) == sorted(want, key=key)
    step = table
    for k in (4, 1, 3):
        step = P.merge_purchase_files(step, files.where(f"file_id = {k}"), tables, f"{tmp_path}/rejected")
    assert sorted(map(tuple, step.collect()), key=key) == sorted(want, key=key)
