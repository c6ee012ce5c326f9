"""Reading the input datasets from Parquet tables or CSV files, bound by column name."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.schemas import DATASETS, TABLE_NAMES, bind_by_name
from tallyworks.sources.csv_text import typed_value
from tallyworks.sources.quoted_csv import read_quoted_csv


def table_path(root: str, table: str) -> str:
    """Location of a table in a folder of Parquet tables (``<root>/<table>.parquet``)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A Parquet table from a folder of tables, as stored."""
    return spark.read.parquet(table_path(root, table))


def read_dataset(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """One of the four datasets (movies, transactions, sessions, logs) from a folder of
    tables, bound by name to the registry's columns and types."""
    return bind_by_name(read_table(spark, root, TABLE_NAMES[kind]), DATASETS[kind])


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Whether the files at ``path`` are Parquet, by the name of the first; else they are CSV."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    first = files.select("path").first()
    return first is None or ".parquet" in first["path"].rsplit("/", 1)[-1]


def read_input(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A dataset from a file or folder given on the command line.

    Parquet files are bound to the registry's columns by name. Anything else is read as CSV
    with :func:`read_csv_typed`, whatever its name, compressed or not.
    """
    if is_parquet(spark, path):
        return bind_by_name(spark.read.parquet(path), DATASETS[kind])
    return read_csv_typed(spark, path, DATASETS[kind])


#: Stands for a quoted empty text while CSV is read, as Spark takes both kinds of nothing for null.
EMPTY_TEXT = "\x00"


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = False, empty: str = "") -> DataFrame:
    """A CSV file with a header, all columns as strings, values kept exactly (no trimming).

    No inference pass: types are applied afterwards by name. ``multi_line`` reads quoted
    values that contain line breaks; it stops Spark from splitting a file across tasks, so
    it is off unless the data needs it. ``empty`` is what a quoted empty value reads as.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("emptyValue", empty)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header and types inferred from the data (an extra scan)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """For each file at ``path``: file, header (a hash of its first line that isn't empty) and broken, whether quoted fields have line breaks.

    Only such fields leave a line with an odd number of quotes. One pass over the text tells
    both. Tasks keep numbers for each file and no lines, so they needn't sort the text.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    place = F.expr("CAST(_metadata.file_block_start AS DECIMAL(38)) * 18446744073709551616 + monotonically_increasing_id()").cast("decimal(38)")
    lines = lines.select("value", F.input_file_name().alias("file"), place.alias("place")).where("value <> ''")
    odd = F.expr("(length(value) - length(replace(value, '\"', ''))) % 2 = 1")
    return lines.groupBy("file").agg(F.min_by(F.xxhash64("value"), "place").alias("header"), F.max(odd).alias("broken"))


def files_by_header(spark: SparkSession, path: str | list[str]) -> list[tuple[list[str], bool]]:
    """The files at ``path``, grouped by header, and whether quoted fields have line breaks. Only file names come to the driver."""
    groups = file_headers(spark, path).groupBy("header", "broken").agg(F.collect_list("file").alias("files")).collect()
    return [([unquote(f) for f in r["files"]], r["broken"]) for r in groups]


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """CSV files read with a declared schema, columns bound by each file's own header.

    ``path`` is a file or a folder, with subfolders or compressed files as they come. Header
    names match the schema ignoring case and surrounding spaces, in any order; schema columns
    missing from a header are null and extra columns are dropped. Every field is read as text
    and converted by the rules of :func:`typed_value` (a value that is not valid for its type
    becomes null and the row is kept); no inference pass runs. An empty field is null, a
    quoted empty text is an empty text. Line breaks inside quotes belong to the value, and files
    that have them are still read in parallel.
    """
    groups = files_by_header(spark, path)
    parts = [_bound(read_csv_text(spark, files, empty=EMPTY_TEXT), schema) for files, broken in groups if not broken]
    if quoted := [f for files, broken in groups if broken for f in files]:
        parts += [_bound(table, schema) for table in read_quoted_csv(spark, quoted, EMPTY_TEXT)]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _bound(text: DataFrame, schema: StructType) -> DataFrame:
    by_name = {c.strip().lower(): c for c in text.columns}
    cols = []
    for f in schema.fields:
        src = by_name.get(f.name.lower())
        text_value = F.lit(None) if src is None else F.when(F.col(f"`{src}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{src}`"))
        value = typed_value(text_value.cast("string"), f.dataType)
        cols.append(value.cast(f.dataType).alias(f.name))
    return text.select(*cols)


def read_in_arrival_order(spark: SparkSession, root: str, kind: str, *columns: str) -> DataFrame:
    """Columns of a dataset with each row's place in its table: file and row.

    ``file`` orders the table's files by modification time, then name; ``row`` is the row's
    position in its file. Both come from the scan itself, so nothing is counted.
    """
    table = read_table(spark, root, TABLE_NAMES[kind])
    file = F.struct("_metadata.file_modification_time", "_metadata.file_name")
    return table.select(*columns, file.alias("file"), F.col("_metadata.row_index").alias("row"))
