"""Reading large CSV files whose quoted fields contain line breaks, in parallel.

Where a file is cut for reading, nothing tells whether a line break stands inside a quoted field.
But it does exactly if an odd number of quotes comes before it. So one pass counts the quotes of
each block, their running sum gives the state at each block's start, and a second pass joins the
lines of each record. Only records that lie across two blocks are moved to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BLOCKS = "file string, block long, quotes long, lines long, even long, header string, skipped long"
_RECORDS = "file string, number long, block long, text string, whole boolean"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, str]]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("file", "block", "value")))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: its quotes, its lines, those that end after an even number of quotes, and the file's header with its record's number."""
    now, quotes, lines, even, header, skipped, held = None, 0, 0, 0, None, 0, []
    for file, block, line in _lines(batches):
        if (file, block) != now:
            if now:
                yield _batch([(*now, quotes, lines, even, header, skipped)], _BLOCKS)
            now, quotes, lines, even, header, skipped, held = (file, block), 0, 0, 0, None, 0, []
        quotes += line.count('"')
        lines += 1
        even += quotes % 2 == 0
        if block == 0 and header is None:
            held.append(line)
            if quotes % 2 == 0:
                header, skipped, held = "\n".join(held).strip("\r\ufeff") or None, even - 1, []
    if now:
        yield _batch([(*now, quotes, lines, even, header, skipped)], _BLOCKS)


def _joined(batches: Iterator[pa.RecordBatch], starts: dict[tuple[str, int], tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """The records of each block; those that begin or end in another one are marked as not whole."""
    now, odd, number, whole, held, rows, size = None, 0, 0, True, [], [], 0
    for file, block, line in _lines(batches):
        if (file, block) != now:
            if held:
                rows.append((*now[:1], number, now[1], "\n".join(held), False))
            now, held = (file, block), []
            if now not in starts:
                raise RuntimeError(f"{file} was divided in other blocks when its quotes were counted")
            odd, number = starts[now]
            whole = not odd
        held.append(line)
        size += len(line)
        odd ^= line.count('"') & 1
        if not odd:
            rows.append((file, number, block, "\n".join(held), whole))
            number, whole, held = number + 1, True, []
        if len(rows) >= 1000 or rows and size > 1 << 24:
            yield _batch(rows, _RECORDS)
            rows, size = [], 0
    if held:
        rows.append((now[0], number, now[1], "\n".join(held), False))
    yield _batch(rows, _RECORDS)


def csv_records(spark: SparkSession, files: str | list[str]) -> tuple[DataFrame, dict[tuple[str, int], list[str]]]:
    """All records of CSV files with their line breaks, and the files of each header.

    Returns (file, number, text), where number counts a file's records from 0, blank ones
    included, and the files of each header, given as its text and number. The driver gets a row
    for each block.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(files)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.mapInArrow(_counted, _BLOCKS).withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    blocks = blocks.withColumn("number", F.coalesce(F.sum(F.expr("IF(odd = 0, even, lines - even)")).over(before), F.lit(0)))
    starts, headers = {}, {}
    for row in blocks.select("file", "block", "odd", "number", "header", "skipped").collect():
        starts[row["file"], row["block"]] = row["odd"], row["number"]
        if row["header"] is not None:
            headers.setdefault((row["header"], row["skipped"]), []).append(row["file"])
    records = lines.mapInArrow(partial(_joined, starts=starts), _RECORDS)
    parts = records.where("NOT whole").groupBy("file", "number").agg(F.expr("array_join(transform(array_sort(collect_list(struct(block, text))), x -> x.text), '\n') AS text"))
    return records.where("whole").select("file", "number", "text").unionByName(parts), headers


def read_quoted_csv(spark: SparkSession, files: str | list[str], empty: str) -> list[DataFrame]:
    """CSV files with a header and any line breaks inside quotes; a table for each header, all columns as strings.

    Values are kept exactly, but a quoted empty one reads as ``empty`` (which may not be empty, as
    Spark would make it null); an unquoted empty value is null. Of columns with one name, the
    first counts.
    """
    records, headers = csv_records(spark, files)
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    out = []
    for (header, skipped), own in headers.items():
        layout = ", ".join(f"c{k} string" for k in range(header.count(",") + 1))
        names = spark.range(1).select(F.from_csv(F.lit(header), layout, options).alias("r")).select("r.*").first()
        rows = records if len(headers) == 1 else records.join(spark.createDataFrame([(f,) for f in own], "file string"), "file", "left_semi")
        rows = rows.where(F.col("number") > skipped).select(F.regexp_replace("text", r"\r\z", "").alias("text")).where("text <> ''")
        rows = rows.select(F.from_csv("text", layout, options | {"emptyValue": empty}).alias("r"))
        chosen = {name: k for k, name in reversed(list(enumerate(names))) if name is not None}
        out.append(rows.select(*(F.col(f"r.c{k}").alias(name) for name, k in sorted(chosen.items(), key=lambda x: x[1]))))
    return out
