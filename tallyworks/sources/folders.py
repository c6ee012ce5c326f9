"""Dataset stores kept as folders of CSV files (for example an HDFS folder and a local one).

The folder counterparts of :mod:`tallyworks.sources.store`: listing with exact row counts,
reading a named dataset from the first store that has it, and landing an uploaded CSV file.
A dataset is a top-level entry of a store folder: a ``.csv`` file, or a folder of CSV part
files written by Spark under a ``.csv`` name; parts roll up to their dataset.

Folders are listed with Spark's ``binaryFile`` source, in parallel; it does
not return zero-byte files, so an empty file is not listed here (the table-backed store
lists it with size 0).
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.tables import read_csv_text

CSV_SUFFIX = ".csv"


def qualified(root: str) -> str:
    """A folder path with a scheme, as Spark reports file paths (``file:/...`` for local)."""
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root):
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def _dataset_name(path: str, root: str) -> Column:
    """The first path entry below the store folder ``root``."""
    plain = F.regexp_replace(path, "^file:/+", "file:/")
    return F.regexp_extract(plain, "^" + re.escape(qualified(root)) + "/([^/]+)", 1)


def folder_inventory(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """One row per CSV dataset per store: name, source, size (bytes of all its files) and
    records (data rows, each part's header excluded).

    Sizes come from the listing and rows from a scan of lines, so no file is held whole.
    """
    parts = []
    for store, root in roots.items():
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        listed = listed.select(_dataset_name("path", root).alias("name"), F.col("length").alias("size"), F.lit(0).cast("long").alias("records"))
        lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
        lines = lines.select(F.input_file_name().alias("file"), "value").where("NOT value IN ('', '\r')").groupBy("file").count()
        rows = lines.select(F.url_decode("file").alias("path"), (F.col("count") - 1).alias("records")).select(
            _dataset_name("path", root).alias("name"), F.lit(0).cast("long").alias("size"), "records"
        )
        parts.append(listed.unionByName(rows).select(F.lit(store).alias("source"), "name", "size", "records"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = found.filter(F.col("name").endswith(CSV_SUFFIX)).groupBy("name", "source")
    return found.agg(F.sum("size").alias("size"), F.sum("records").alias("records"))


def read_with_fallback(
    spark: SparkSession, name: str, roots: Sequence[tuple[str, str]], promote: bool = True
) -> tuple[str, DataFrame]:
    """Read dataset ``name`` (all columns as text) from the first store folder that has it.

    ``roots`` is an ordered list of (store, folder). When the dataset is found in a later
    store and ``promote`` is set, it is also landed in the first store (never overwriting).
    A name in no store raises FileNotFoundError.
    """
    for i, (store, root) in enumerate(roots):
        path = f"{root.rstrip('/')}/{name}"
        try:
            df = read_csv_text(spark, path)
            df.schema  # resolves the path now
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                continue
            raise
        if i > 0 and promote:
            ingest_csv(spark, path, roots[0][1], name)
        return store, df
    raise FileNotFoundError(f"{name} is in none of the stores")


def ingest_csv(spark: SparkSession, src: str, root: str, name: str) -> str:
    """Land the CSV file at ``src`` in the store folder ``root`` as dataset ``name``.

    Only '.csv' names are accepted; an existing dataset is never overwritten. Lines are
    copied as they are, those of each source file into one file; only a leading byte-order
    mark is left out.
    """
    if not name or not name.endswith(CSV_SUFFIX) or "/" in name:
        raise ValueError(f"not a CSV dataset name: {name!r}")
    target = f"{root.rstrip('/')}/{name}"
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(src)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = lines.select("value", F.xxhash64(F.input_file_name()).alias("part"), place.alias("place"))
    lines = lines.repartition("part").sortWithinPartitions("part", "place").select("value", "part")
    lines.write.mode("errorifexists").option("lineSep", "\n").partitionBy("part").text(target)
    return target
