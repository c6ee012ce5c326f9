"""CSV files with line breaks inside quotes, cut at any place. All values are made up."""

import csv
import os
import random

import pytest

from tallyworks.plans.over_tables import restore_store_backup
from tallyworks.sources.quoted_csv import read_quoted_csv

VALUES = ["plain", "a\nb", "\n", "\r\n", 'say "hi"\n""', ",\n,", " spaced ", "", "漢字\r", '"', "back\\slash\n"]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1997")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_are_whole_wherever_the_file_is_cut(spark, tmp_path, small_blocks):
    rng = random.Random(5)
    rows = [[str(k), rng.choice(VALUES), rng.choice(VALUES) * rng.randrange(1, 40)] for k in range(300)]
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(tmp_path / name, "w", newline="") as out:
            out.write("\n" if name == "b.csv" else "")
            csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=end).writerows([["id", "the\nname", "id"], *rows])
    tables = read_quoted_csv(spark, str(tmp_path), "nothing")
    assert [t.columns for t in tables] == [["id", "the\nname"]] * 2
    for table in tables:
        assert sorted(map(tuple, table.collect())) == sorted((a, b or "nothing") for a, b, _ in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_restored_stores_equal_those_backed_up(spark, name, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    stored = spark.read.parquet(f"{folder}/dataset_files.parquet")
    restored = restore_store_backup(spark, folder)
    assert restored.columns == stored.columns
    assert sorted(map(repr, restored.collect())) == sorted(map(repr, stored.collect()))
