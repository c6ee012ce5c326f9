"""Request-driven processing of one named dataset file from the dataset store.

The file name selects the report. The primary-store copy is read if it exists, else the
fallback copy, which is first promoted into the primary store. The report is written as a
CSV folder (replacing it), conformed to its result table and checked before any row is
loaded, and the table's rows are replaced while its definition is kept. Report rows whose
table key is missing are set aside in a rejects folder (see :func:`key_present`). The caller gets
the store used, where the report went, a 10-row sample and the report's row count.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyworks.operators import logs as L
from tallyworks.operators import movies as M
from tallyworks.operators import sales as S
from tallyworks.operators import sessions as U
from tallyworks.schemas import DATASETS, RESULT_TABLES
from tallyworks.sinks.files import write_csv
from tallyworks.sources.csv_text import parse_csv_column
from tallyworks.sources.store import PRIMARY_STORE, DatasetStore, promotions


@dataclass(frozen=True)
class WebReport:
    kind: str
    report: str
    folder: str
    table: str
    build: Callable[[DataFrame], DataFrame]


# Which report each dataset file name selects, the folder under results/ and the table.
REPORTS: dict[str, WebReport] = {
    "movies_metadata.csv": WebReport("movies", "movie_export", "movies_metadata_raw", "movies_metadata", M.movie_export),
    "ecommerce_transactions.csv": WebReport(
        "transactions", "product_summary", "ecommerce_agg", "ecommerce_transactions_agg", S.product_summary
    ),
    "user_behavior.csv": WebReport("sessions", "user_summary", "user_behavior_agg", "user_behavior_agg", U.user_summary),
    "log_analysis.csv": WebReport("logs", "hourly_summary", "log_analysis_agg", "log_analysis_agg", L.hourly_summary),
}

SUMMARY_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("source", StringType()),
        StructField("report", StringType()),
        StructField("output_path", StringType()),
        StructField("result_table", StringType()),
        StructField("row_count", LongType()),
        StructField("rejected_count", LongType()),
    ]
)

SAMPLE_ROWS = 10


def key_present(table: str):
    """True for report rows whose NOT NULL columns of ``table`` all have values.

    A report over a dirty file can have a group whose key did not parse (a null
    product_id, user_id or movie_id); the table cannot hold that row. Such rows are
    written to ``rejects/<table>`` beside the report instead of failing the request, and
    counted in ``rejected_count``. Every other limit still fails the request.
    """
    cond = F.lit(True)
    for c in RESULT_TABLES[table]:
        if not c.nullable:
            cond = cond & F.col(c.name).isNotNull()
    return cond


def process_dataset(
    spark: SparkSession,
    store: DatasetStore,
    name: str,
    out: str,
    tables,
    operation: str = "aggregate",
    stores: set[str] | None = None,
) -> dict:
    """Run the report that ``name`` selects and publish it; see the module docstring.

    ``stores`` (the stores holding ``name``) saves a listing when the caller knows them.
    Any other name or operation, or a name in neither store, raises.
    """
    spec, source = _resolve(store, name, operation, stores)
    if source != PRIMARY_STORE:
        store.add(promotions(store.files().filter(F.col("file_name") == name)))
    return _publish(store, name, spec, source, out, tables)


def _resolve(store: DatasetStore, name: str, operation: str, stores: set[str] | None) -> tuple[WebReport, str]:
    if operation != "aggregate":
        raise ValueError(f"unsupported operation: {operation!r}")
    if name not in REPORTS:
        raise ValueError(f"no report for dataset {name!r}")
    if stores is None:
        named = store.files().filter(F.col("file_name") == name)
        stores = {r["store"] for r in named.select("store").distinct().collect()}
    if not stores:
        raise FileNotFoundError(f"{name} is in neither store")
    return REPORTS[name], (PRIMARY_STORE if PRIMARY_STORE in stores else sorted(stores)[0])


def _publish(store: DatasetStore, name: str, spec: WebReport, source: str, out: str, tables) -> dict:
    """Parse the chosen copy, build the report, write its folder and table, and summarise."""
    chosen = store.files().filter((F.col("file_name") == name) & (F.col("store") == source))
    rows = parse_csv_column(chosen, DATASETS[spec.kind])
    report = spec.build(rows.drop("store", "file_name", "line_number")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = f"results/{spec.folder}"
        write_csv(report, f"{out.rstrip('/')}/{folder}")
        keyed = key_present(spec.table)
        counts = report.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~keyed).alias("rejected")).first()
        row_count, rejected_rows = counts["rows"], counts["rejected"]
        if rejected_rows:
            write_csv(report.filter(~keyed), f"{out.rstrip('/')}/rejects/{spec.table}")
        tables.replace_rows(report.filter(keyed), spec.table)
        sample = [r.asDict() for r in report.limit(SAMPLE_ROWS).collect()]
    finally:
        report.unpersist()
    return {
        "dataset": name,
        "source": source,
        "report": spec.report,
        "output_path": folder,
        "result_table": spec.table,
        "row_count": row_count,
        "rejected_count": rejected_rows,
        "sample": sample,
    }


def process_each(store: DatasetStore, out: str, tables, parallelism: int = 4) -> list[dict]:
    """Process every dataset name that has a report and is present in a store; what
    :func:`process_dataset` returns for each, sample included, in the order of names.

    One listing finds the names and their stores, and every fallback-only file is promoted
    in one landing write. The requests then run concurrently (up to ``parallelism`` at a
    time): Spark schedules their jobs side by side, and each writes only its own folder and
    table.
    """
    present: dict[str, set[str]] = {}
    listing = store.files().filter(F.col("file_name").isin(list(REPORTS))).select("file_name", "store").distinct()
    for r in listing.collect():
        present.setdefault(r["file_name"], set()).add(r["store"])
    plans = {name: _resolve(store, name, "aggregate", stores) for name, stores in present.items()}
    to_promote = [name for name, (_, source) in plans.items() if source != PRIMARY_STORE]
    if to_promote:
        store.add(promotions(store.files().filter(F.col("file_name").isin(to_promote))))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {
            name: pool.submit(_publish, store, name, spec, source, out, tables)
            for name, (spec, source) in sorted(plans.items())
        }
        return [futures[name].result() for name in sorted(futures)]


def process_all(spark: SparkSession, store: DatasetStore, out: str, tables, parallelism: int = 4) -> DataFrame:
    """:func:`process_each` as a table: one summary row per name, without the samples."""
    results = process_each(store, out, tables, parallelism)
    rows = [tuple(result[f.name] for f in SUMMARY_SCHEMA.fields) for result in results]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
