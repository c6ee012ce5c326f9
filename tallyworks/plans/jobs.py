"""Batch jobs, one per dataset kind, and their command-line entry point.

Each job reads its dataset bound by column name, writes its reports as CSV folders with a
header (replacing them), reports totals, loads a result table, and returns the main result
(with a 10-row preview and the printed summary of :func:`describe_result` left to the
caller). Any write error propagates: a job never reports success after a failed write.

Reports keyed differently are computed together from one pass (grouping sets) and cached
while written. Totals cost no extra pass over the input: movie counts are collected with an
:class:`~pyspark.sql.Observation` while the cleaned rows are written, and the other totals
are read from the cached (small) reports.

Usage::

    python -m tallyworks.plans.jobs <movie|ecommerce|user|log> <input> [output]
        [--tables FOLDER | --jdbc-url URL --jdbc-user USER --jdbc-password-env VAR]
"""

from __future__ import annotations

import argparse
import logging
import os
import sys
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.measures import valid_rating
from tallyworks.operators import logs as L
from tallyworks.operators import movies as M
from tallyworks.operators import sales as S
from tallyworks.operators import sessions as U
from tallyworks.operators.tables import describe_result, preview
from tallyworks.schemas import DATASETS, KIND_ALIASES, bind_by_name
from tallyworks.sinks.files import write_csv
from tallyworks.sinks.result_tables import JdbcResultTables, ParquetResultTables
from tallyworks.sources.tables import is_parquet, read_csv_inferred, read_input
from tallyworks.workspace import stage

log = logging.getLogger(__name__)

TOP_USERS = 100


@dataclass
class JobResult:
    """What a job returns: its main result, the folders it wrote and its totals."""

    result: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)
    totals: dict[str, object] = field(default_factory=dict)


def _observed(obs: Observation) -> dict[str, object]:
    return dict(obs.get)


def movie_report_job(movies: DataFrame, out: str, tables=None) -> JobResult:
    """Clean ratings, write raw/ (the valid rows), director_stats/, genre_stats/ and
    year_stats/, report total and valid movie counts, and load the unfiltered export into
    movies_metadata. Returns the valid movies, rows unchanged.

    The three side reports come from one aggregation (grouping sets), cached while they
    are written, so the input is scanned once for all three.
    """
    obs = Observation("movie_totals")
    counted = movies.observe(
        obs,
        F.count(F.lit(1)).alias("total_movies"),
        F.count_if(valid_rating("rating")).alias("valid_movies"),
    )
    outputs = {k: f"{out}/{k}" for k in ("raw", "director_stats", "genre_stats", "year_stats")}
    write_csv(M.valid_movies(counted), outputs["raw"])
    valid = M.valid_movies(movies)
    combined = M.side_aggregate(valid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, report in M.side_reports(combined).items():
            write_csv(report, outputs[name])
    finally:
        combined.unpersist()
    totals = _observed(obs)
    log.info("movies: %s", totals)
    if tables is not None:
        tables.replace_table(M.movie_export(movies), "movies_metadata")
    return JobResult(valid, outputs, totals)


def sales_report_job(transactions: DataFrame, out: str, tables=None) -> JobResult:
    """Write the per-product sales report to ``out``, load it into
    ecommerce_transactions_agg and report the overall sales total.

    The input is aggregated once; the folder, the table, the total and the returned report
    all read that result (one row per product).
    """
    unordered = stage(transactions.sparkSession, S.product_sales_unordered(transactions), "product-sales")
    report = S.order_product_report(unordered)
    write_csv(report, out)
    totals = unordered.agg(F.sum("total_sales").alias("total_sales")).first().asDict()
    log.info("sales: %s", totals)
    if tables is not None:
        tables.replace_table(report, "ecommerce_transactions_agg")
    return JobResult(report, {"report": out}, totals)


def session_report_job(sessions: DataFrame, out: str, tables=None, top_n: int = TOP_USERS) -> JobResult:
    """Write user_stats/ and device_stats/, report the distinct-user total, and load the
    top ``top_n`` users into user_behavior_agg. Returns the per-user report.

    Both reports come from one aggregation (grouping sets) of the input, which everything
    else reads; the total is the number of user rows.
    """
    outputs = {k: f"{out}/{k}" for k in ("user_stats", "device_stats")}
    users, devices = U.job_reports(stage(sessions.sparkSession, U.job_aggregate(sessions), "session-reports"))
    report = U.order_user_report(users)
    write_csv(report, outputs["user_stats"])
    write_csv(devices, outputs["device_stats"])
    totals = {"total_users": users.count()}
    log.info("sessions: %s", totals)
    if tables is not None:
        tables.replace_table(report.limit(top_n), "user_behavior_agg")
    return JobResult(report, outputs, totals)


def log_report_job(logs: DataFrame, out: str, tables=None) -> JobResult:
    """Write hourly_stats/ and endpoint_stats/, report total requests and the unweighted
    mean hourly error rate, and load the hourly rows into log_analysis_agg.

    Both reports come from one aggregation (grouping sets) of the input, which everything
    else reads; the hourly rows carry a count of all rows, so the totals need no further scan.
    """
    outputs = {k: f"{out}/{k}" for k in ("hourly_stats", "endpoint_stats")}
    hourly, endpoint = L.job_reports(stage(logs.sparkSession, L.job_aggregate(logs), "log-reports"))
    report = hourly.drop("rows").orderBy(F.asc_nulls_first("hour"))
    write_csv(report, outputs["hourly_stats"])
    write_csv(L.order_endpoint_report(endpoint), outputs["endpoint_stats"])
    totals = (
        hourly.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_requests"),
            F.avg("error_rate").alias("avg_error_rate"),
        )
        .first()
        .asDict()
    )
    log.info("logs: %s", totals)
    if tables is not None:
        tables.replace_table(report, "log_analysis_agg")
    return JobResult(report, outputs, totals)


def movie_ratings_job(movies: DataFrame, out: str, tables) -> JobResult:
    """Write the per-film ratings report to ``out`` as CSV, load it into
    movie_stats_from_notebook and return it, best films first."""
    report = M.order_movie_ratings(stage(movies.sparkSession, M.movie_ratings(movies), "movie-ratings"))
    write_csv(report, out)
    tables.replace_table(report, "movie_stats_from_notebook")
    return JobResult(report, {"report": out})


JOBS = {
    "movies": movie_report_job,
    "transactions": sales_report_job,
    "sessions": session_report_job,
    "logs": log_report_job,
}


def run_job(spark: SparkSession, kind: str, input_path: str, out: str, tables=None, infer_types: bool = False) -> JobResult:
    """Read ``input_path`` as dataset ``kind`` (a command-line alias such as 'movie' or a
    registry name) and run that kind's job.

    A CSV input is parsed once and staged as Parquet under the checkpoint folder, so the
    job's reports scan typed columns rather than re-reading text. With ``infer_types``, Spark
    tells a CSV input's types from its data, for files whose numbers or times are written in
    other forms than the registry's; what doesn't fit the registry's type is null.
    """
    kind = KIND_ALIASES.get(kind, kind)
    if kind not in JOBS:
        raise ValueError(f"unknown dataset kind: {kind!r}")
    csv = not is_parquet(spark, input_path)
    data = bind_by_name(read_csv_inferred(spark, input_path), DATASETS[kind]) if csv and infer_types else read_input(spark, input_path, kind)
    if csv:
        data = stage(spark, data, f"input-{kind}")
    return JOBS[kind](data, out, tables)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyworks.plans.jobs", description="Run a batch report job.")
    p.add_argument("kind", choices=sorted(KIND_ALIASES))
    p.add_argument("input")
    p.add_argument("output", nargs="?")
    p.add_argument("--infer-types", action="store_true", help="tell a CSV input's types from its data")
    p.add_argument("--tables", help="folder of Parquet result tables")
    p.add_argument("--jdbc-url", help="JDBC URL of the result database")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-env", help="environment variable holding the password")
    p.add_argument("--jdbc-driver")
    return p


def run_cli(spark: SparkSession, argv: list[str]) -> JobResult:
    """Run the job a command line asks for on ``spark``, printing totals, a 10-row
    preview and the summary statistics of the main result."""
    args = _parser().parse_args(argv)
    out = args.output or f"results/{args.kind}_output"
    tables = None
    if args.jdbc_url:
        props = {"user": args.jdbc_user or ""}
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        if args.jdbc_driver:
            props["driver"] = args.jdbc_driver
        tables = JdbcResultTables(args.jdbc_url, props)
    elif args.tables:
        tables = ParquetResultTables(args.tables)
    job = run_job(spark, args.kind, args.input, out, tables, args.infer_types)
    print(f"totals: {job.totals}")
    print(f"outputs: {job.outputs}")
    preview(job.result, 10).show(truncate=False)
    describe_result(job.result).show()
    return job


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    kind = _parser().parse_args(argv).kind
    spark = SparkSession.builder.appName(f"tallyworks-{kind}").config("spark.ui.enabled", "false").getOrCreate()
    try:
        run_cli(spark, argv)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
