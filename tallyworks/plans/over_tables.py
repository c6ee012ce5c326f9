"""Ready-made report plans over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables (``movies``,
``shop_transactions``, ``user_sessions``, ``access_logs``, ``dataset_files``, ``uploads``)
and returns the report as a lazy DataFrame over the whole tables. Plans that publish files,
land files in the dataset store or keep stream progress write under a fresh folder below
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import arrivals as A
from tallyworks.operators import checks as C
from tallyworks.operators import conform as K
from tallyworks.operators import customers as B
from tallyworks.operators import demand
from tallyworks.operators import logs as L
from tallyworks.operators import movies as M
from tallyworks.operators import recommendations, retention
from tallyworks.operators import sales as S
from tallyworks.operators import segments
from tallyworks.operators import series as G
from tallyworks.operators import sessions as U
from tallyworks.operators import tables as T
from tallyworks.operators import traffic
from tallyworks.plans import from_files, jobs, purchases, refresh, web
from tallyworks.schemas import DATASETS, TABLE_NAMES
from tallyworks.sinks.result_tables import ParquetResultTables
from tallyworks.sources import backup
from tallyworks.sources import store as ST
from tallyworks.sources.tables import read_dataset, read_in_arrival_order, read_table, table_path
from tallyworks.streaming import bursts, unsold
from tallyworks.streaming import reports as R
from tallyworks.workspace import checkpoint_root, stage, work_dir

# --- inputs -------------------------------------------------------------------------


def movies(spark: SparkSession, root: str) -> DataFrame:
    """The movies table bound to the movie columns and types."""
    return read_dataset(spark, root, "movies")


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The shop purchase table bound to the purchase columns and types."""
    return read_dataset(spark, root, "transactions")


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """The user session table bound to the session columns and types."""
    return read_dataset(spark, root, "sessions")


def logs(spark: SparkSession, root: str) -> DataFrame:
    """The API log table bound to the declared log columns and types."""
    return read_dataset(spark, root, "logs")


def dataset_files(spark: SparkSession, root: str) -> DataFrame:
    """The dataset store: one row per stored file with its whole text."""
    return read_table(spark, root, "dataset_files")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    """The upload queue."""
    return read_table(spark, root, "uploads")


def _store(spark: SparkSession, root: str, purpose: str) -> ST.DatasetStore:
    """The dataset store of ``root``: its files table plus a fresh landing folder."""
    return ST.DatasetStore(spark, table_path(root, "dataset_files"), f"{work_dir(spark, purpose)}/landing")


# --- movies -------------------------------------------------------------------------


def director_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per director over validly rated movies: mean rating, film count, total votes."""
    return M.director_stats(M.valid_movies(movies(spark, root)))


def genre_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per genre over validly rated movies: mean rating, film count, mean votes."""
    return M.genre_stats(M.valid_movies(movies(spark, root)))


def year_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per release year over validly rated movies: mean rating and film count."""
    return M.year_stats(M.valid_movies(movies(spark, root)))


def movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per film over all movies: mean rating and rating count, best first."""
    return M.movie_ratings(movies(spark, root))


def genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per genre over all movies: mean rating and rating count, best first."""
    return M.genre_ratings(movies(spark, root))


def genre_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per genre over all movies: mean rating, unordered."""
    return M.genre_avg_rating(movies(spark, root))


def movie_totals(spark: SparkSession, root: str) -> DataFrame:
    """All movie rows and those with a valid rating, in one row."""
    return M.movie_totals(movies(spark, root))


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best-rated films over all movies."""
    return M.top_rated_movies(movies(spark, root))


def top_titles(spark: SparkSession, root: str) -> DataFrame:
    """The SQL ranking of (title, genre) groups with at least 100 rows, top 10."""
    return M.top_titles(spark, movies(spark, root))


def movie_export(spark: SparkSession, root: str) -> DataFrame:
    """All movies in the shape of the movies_metadata table."""
    return M.movie_export(movies(spark, root))


def movie_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Movies the rating check rejects, with the reason."""
    return M.movie_rejects(movies(spark, root))


def conform_movie_rows(spark: SparkSession, root: str) -> DataFrame:
    """The movie export conformed to the movies_metadata table's types and limits."""
    return K.conform_checked(M.movie_export(movies(spark, root)), "movies_metadata")


def browse_movies(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 movies ordered by every column, through the checked browse call."""
    read_table(spark, root, "movies").createOrReplaceTempView("movies")
    return T.browse_table(spark, "movies", 100, order_by=list(DATASETS["movies"].fieldNames()))


def preview_movies(spark: SparkSession, root: str) -> DataFrame:
    """The first 10 cleaned movies in id order, as the movie job prints after running."""
    order = [F.asc_nulls_first(c) for c in M.MOVIE_COLUMNS]
    return T.preview(M.valid_movies(movies(spark, root)), 10, order_by=order)


def movie_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The movie batch job; writes its folders and table, returns the cleaned movies."""
    out = work_dir(spark, "movie_report_job")
    return jobs.movie_report_job(movies(spark, root), f"{out}/results", ParquetResultTables(f"{out}/tables")).result


# --- sales --------------------------------------------------------------------------


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """The full per-product sales report, best sellers first (no side outputs)."""
    return S.product_sales(transactions(spark, root))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product spelling: sales, purchase count, mean price; unordered."""
    return S.product_summary(transactions(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per category: sales and purchase count, largest first."""
    return S.category_sales(transactions(spark, root))


def sales_total(spark: SparkSession, root: str) -> DataFrame:
    """The overall sales amount, in one row."""
    return S.sales_total(transactions(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's sales and percentage share of all sales."""
    return S.category_share(transactions(spark, root))


def sales_bar_series(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best-selling products as bar labels and values."""
    order = [F.desc_nulls_last("total_sales")] + [F.asc_nulls_first(k) for k in S.PRODUCT_KEYS]
    return G.bar_series(S.product_summary(transactions(spark, root)), order, "product_name", "total_sales", 20)


def category_pie_series(spark: SparkSession, root: str) -> DataFrame:
    """The 10 largest categories by sales as pie slices."""
    order = [F.desc_nulls_last("total_sales"), F.asc_nulls_first("category")]
    report = S.category_sales(transactions(spark, root))
    return G.pie_series(report, order, "category", "total_sales", 10)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and purchase count per calendar day of purchase."""
    return S.daily_sales(transactions(spark, root))


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Products recorded under more than one (name, category) spelling."""
    return S.product_name_variants(transactions(spark, root))


def conform_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """The product summary conformed to the ecommerce_transactions_agg table."""
    return K.conform_checked(S.product_summary(transactions(spark, root)), "ecommerce_transactions_agg")


def describe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min and max of the numeric purchase columns."""
    cols = ["transaction_id", "user_id", "product_id", "quantity", "price", "total_amount"]
    return T.describe_numeric(transactions(spark, root), cols)


def sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The sales batch job; writes its folder and table, returns the product report."""
    out = work_dir(spark, "sales_report_job")
    return jobs.sales_report_job(transactions(spark, root), f"{out}/results", ParquetResultTables(f"{out}/tables")).result


# --- sessions -----------------------------------------------------------------------


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: session count and total and mean duration; unordered."""
    return U.user_summary(sessions(spark, root))


def device_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per device type: session count and mean duration."""
    return U.device_stats(sessions(spark, root))


def user_total(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with sessions, a missing user counting as one."""
    return U.user_total(sessions(spark, root))


def top_users(spark: SparkSession, root: str) -> DataFrame:
    """The 100 users with the most sessions, with the full per-user report."""
    return U.top_users(sessions(spark, root))


def approx_user_total(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users (HyperLogLog++, 1% relative error)."""
    return U.approx_user_total(sessions(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per calendar day."""
    return U.approx_daily_active_users(sessions(spark, root))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per week, merged from daily sketches."""
    return U.weekly_active_users(sessions(spark, root))


def session_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The session batch job; writes its folders and table, returns the user report."""
    out = work_dir(spark, "session_report_job")
    return jobs.session_report_job(sessions(spark, root), f"{out}/results", ParquetResultTables(f"{out}/tables")).result


# --- logs ---------------------------------------------------------------------------


def hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day: requests, errors and mean response time; unordered."""
    return L.hourly_summary(logs(spark, root))


def endpoint_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (endpoint, method): requests, mean response time and errors, busiest first."""
    return L.endpoint_stats(logs(spark, root))


def log_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total requests and the unweighted mean of the hourly error rates."""
    return L.log_totals(logs(spark, root))


def hourly_endpoint_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per (hour of day, endpoint): requests, errors and error rate."""
    return L.hourly_endpoint_errors(logs(spark, root))


def approx_response_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per hour."""
    return L.approx_response_percentiles(logs(spark, root))


def status_classes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour of day in each status class."""
    return L.status_classes_by_hour(logs(spark, root))


def request_line_series(spark: SparkSession, root: str) -> DataFrame:
    """Request counts of the first 20 hours of the hourly report, for a line chart."""
    hourly = L.hourly_stats_unordered(logs(spark, root))
    return G.line_series(hourly, [F.asc_nulls_first("hour")], "request_count", 20, keep=["hour"])


def log_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The log batch job; writes its folders and table, returns the hourly report."""
    out = work_dir(spark, "log_report_job")
    return jobs.log_report_job(logs(spark, root), f"{out}/results", ParquetResultTables(f"{out}/tables")).result


# --- across datasets ----------------------------------------------------------------

# An example of a user's SQL over the registered views: size and group count of each.
VIEWS_OVERVIEW_QUERY = """
SELECT 'movies_metadata' AS view_name, COUNT(*) AS row_count, COUNT(DISTINCT genre) AS group_count
FROM movies_metadata
UNION ALL
SELECT 'ecommerce', COUNT(*), COUNT(DISTINCT category) FROM ecommerce
"""

VIEWS_OVERVIEW_SQL = """
SELECT 'movies_metadata' AS view_name, COUNT(*) AS row_count, COUNT(DISTINCT genre) AS group_count
FROM movies
UNION ALL
SELECT 'ecommerce', COUNT(*), COUNT(DISTINCT category) FROM shop_transactions
"""


def sql_over_views(spark: SparkSession, root: str, query: str = VIEWS_OVERVIEW_QUERY) -> DataFrame:
    """Run SQL over movies registered as movies_metadata and purchases as ecommerce."""
    views = {"movies_metadata": movies(spark, root), "ecommerce": transactions(spark, root)}
    return T.run_sql(spark, query, views)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the four input tables."""
    names = [TABLE_NAMES[k] for k in ("movies", "transactions", "sessions", "logs")]
    return T.table_row_counts({n: read_table(spark, root, n) for n in names})


def report_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Cross-checks between the reports; fails when one disagrees."""
    return C.report_consistency_check(transactions(spark, root), logs(spark, root), movies(spark, root))


def read_result_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish the product summary as ecommerce_transactions_agg, then load the table back
    as a browsing or chart page would."""
    tables = ParquetResultTables(f"{work_dir(spark, 'read_result_table')}/tables")
    tables.replace_table(S.product_summary(transactions(spark, root)), "ecommerce_transactions_agg")
    return tables.read(spark, "ecommerce_transactions_agg")


def refresh_result_tables(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Recompute the four published reports and replace their result tables in one commit.

    They lie in the folder ``published``, or in a new one if none is given.
    """
    out = published or work_dir(spark, "refresh_result_tables")
    reports = {
        "movies_metadata": M.movie_export(movies(spark, root)),
        "ecommerce_transactions_agg": S.product_summary(transactions(spark, root)),
        "user_behavior_agg": U.user_summary(sessions(spark, root)),
        "log_analysis_agg": L.hourly_summary(logs(spark, root)),
    }
    return refresh.refresh_result_tables(reports, ParquetResultTables(f"{out}/tables"), f"{out}/rejects")


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's browsing and buying side by side."""
    return B.customer_activity(sessions(spark, root), transactions(spark, root))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the device and browser of the buyer's latest session before each purchase."""
    return B.purchase_attribution(transactions(spark, root), sessions(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that a user buys on one day, with their lift."""
    return B.products_bought_together(transactions(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every customer, from what buyers of the same products bought."""
    return recommendations.recommend_products(transactions(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they buy."""
    return segments.customer_segments(transactions(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each product's expected sales on each day of the coming week."""
    return demand.demand_forecast(transactions(spark, root))


def log_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each client address, rebuilt from its requests."""
    return B.log_visits(logs(spark, root))


def route_stats(spark: SparkSession, root: str) -> DataFrame:
    """Requests, errors and response times per API route, ids folded."""
    return traffic.route_stats(logs(spark, root))


def peak_requests(spark: SparkSession, root: str) -> DataFrame:
    """The most requests in progress at once, per endpoint and for the whole service."""
    return traffic.peak_requests(logs(spark, root))


def unusual_error_hours(spark: SparkSession, root: str) -> DataFrame:
    """Every endpoint's hours, those marked in which far more requests failed than the day before."""
    return traffic.unusual_error_hours(logs(spark, root))


def busiest_endpoints(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """The busiest endpoints of the last 1, 3 and 7 days, from daily summaries kept in ``summaries``."""
    path = summaries or f"{work_dir(spark, 'busiest_endpoints')}/days"
    traffic.summarize_endpoints(logs(spark, root), path)
    return traffic.busiest_endpoints(spark.read.parquet(path))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each first week return in each later week."""
    return retention.user_retention(sessions(spark, root))


def clean_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Usable purchases, each once, under their product's main name and category."""
    return purchases.clean_purchases_job(transactions(spark, root), work_dir(spark, "clean_purchases_job"))


def merge_purchase_files(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """The purchases with all corrections and additions of the stored purchase files.

    With the folder ``published`` of an earlier run, its result table is replaced.
    """
    out = published or work_dir(spark, "merge_purchase_files")
    return purchases.merge_purchase_files(transactions(spark, root), dataset_files(spark, root), ParquetResultTables(f"{out}/tables"), f"{out}/rejected")


def movie_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the per-film ratings report to its folder and result table."""
    out = work_dir(spark, "movie_ratings_job")
    return jobs.movie_ratings_job(movies(spark, root), f"{out}/results/notebook_output", ParquetResultTables(f"{out}/tables")).result


def conform_user_rows(spark: SparkSession, root: str) -> DataFrame:
    """The user summary conformed to the user_behavior_agg table. The row of sessions without
    a user, which the table can't hold, is written beside it."""
    summary = stage(spark, U.user_summary(sessions(spark, root)), "user-summary")
    summary.where("user_id IS NULL").write.parquet(f"{work_dir(spark, 'conform_user_rows')}/set_aside")
    return K.conform_checked(summary.where("user_id IS NOT NULL"), "user_behavior_agg")


def conform_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """The hourly summary conformed to the log_analysis_agg table."""
    return K.conform_checked(L.hourly_summary(logs(spark, root)), "log_analysis_agg")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per table and calendar day: rows, rows that arrived after a row with a later
    timestamp, and the largest lateness in seconds, for logs, purchases and sessions kept
    in arrival order."""
    parts = []
    for kind in ("logs", "transactions", "sessions"):
        report = A.late_arrivals(read_in_arrival_order(spark, root, kind, "timestamp"))
        parts.append(report.select(F.lit(TABLE_NAMES[kind]).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- dataset store ------------------------------------------------------------------


def dataset_inventory(spark: SparkSession, root: str) -> DataFrame:
    """CSV files per store with size in bytes and exact data rows."""
    return ST.dataset_inventory(dataset_files(spark, root))


def dataset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact data rows of every stored file."""
    return ST.dataset_row_counts(dataset_files(spark, root))


def resolve_dataset_file(spark: SparkSession, root: str) -> DataFrame:
    """Which store each CSV name is read from; local-only files are promoted."""
    checkpoint_root(spark)
    store = _store(spark, root, "resolve_dataset_file")
    files = store.files()
    resolved = ST.resolve_dataset_files(files).checkpoint(eager=True)
    store.add(ST.promotions(files))
    return resolved


def ingest_upload(spark: SparkSession, root: str) -> DataFrame:
    """Land the upload queue in the primary store and return each upload's outcome."""
    store = _store(spark, root, "ingest_upload")
    return _ingest(spark, root, store)


def _ingest(spark: SparkSession, root: str, store: ST.DatasetStore) -> DataFrame:
    """Label every upload (checkpointed, so landing cannot change the labels) and land the
    stored ones in the primary store."""
    checkpoint_root(spark)
    outcomes = ST.upload_outcomes(uploads(spark, root), store.files()).checkpoint(eager=True)
    wanted = outcomes.filter(F.col("outcome") == "stored").select("upload_id")
    stored = uploads(spark, root).join(wanted, "upload_id", "left_semi").select(
        F.lit(ST.PRIMARY_STORE).alias("store"),
        "file_name",
        F.col("uploaded_at").alias("modified_at"),
        "content",
    )
    store.add(stored)
    return outcomes


def inventory_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the upload queue, then list the CSV files of both stores with sizes and rows."""
    store = _store(spark, root, "inventory_after_ingest")
    _ingest(spark, root, store)
    return ST.dataset_inventory(store.files())


def parse_uploaded_movies(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every stored movie CSV file, bound by header name."""
    return ST.parse_dataset_files(dataset_files(spark, root), "movies")


def parse_uploaded_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every stored purchase CSV file, bound by header name."""
    return ST.parse_dataset_files(dataset_files(spark, root), "transactions")


def parse_uploaded_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every stored session CSV file, bound by header name."""
    return ST.parse_dataset_files(dataset_files(spark, root), "sessions")


def parse_uploaded_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every stored log CSV file, read with the declared log schema."""
    return ST.parse_dataset_files(dataset_files(spark, root), "logs")


def restore_store_backup(spark: SparkSession, root: str) -> DataFrame:
    """Back both dataset stores up as one CSV file, then restore them from that file."""
    path = f"{work_dir(spark, 'restore_store_backup')}/backup"
    backup.back_up_store(dataset_files(spark, root), path)
    return backup.restore_store(spark, path)


def movie_report_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The movie job over all stored movie files; returns the valid parsed rows."""
    out = work_dir(spark, "movie_report_from_files")
    return from_files.movie_report_from_files(dataset_files(spark, root), out).result


def sales_report_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The sales job over all stored purchase files; returns the product report."""
    out = work_dir(spark, "sales_report_from_files")
    return from_files.sales_report_from_files(dataset_files(spark, root), out).result


def session_report_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The session job over all stored session files; returns the user report."""
    out = work_dir(spark, "session_report_from_files")
    return from_files.session_report_from_files(dataset_files(spark, root), out).result


def log_report_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The log job over all stored log files; returns the hourly report."""
    out = work_dir(spark, "log_report_from_files")
    return from_files.log_report_from_files(dataset_files(spark, root), out).result


def web_process_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Process each of the four dataset names present in a store, as web requests would."""
    out = work_dir(spark, "web_process_dataset")
    store = ST.DatasetStore(spark, table_path(root, "dataset_files"), f"{out}/landing")
    return web.process_all(spark, store, out, ParquetResultTables(f"{out}/tables"))


# --- streaming ----------------------------------------------------------------------
# Each stream keeps its progress and output in ``progress``; given the same folder again, it
# goes on where it stopped. Without one, it starts anew.


def _stream(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return R.table_stream(spark, table_path(root, TABLE_NAMES[kind]), DATASETS[kind])


def hourly_stats_stream(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """The hourly log report kept by a stream over the log table."""
    out = progress or work_dir(spark, "hourly_stats_stream")
    return R.hourly_stats_stream(spark, _stream(spark, root, "logs"), f"{out}/changes", f"{out}/checkpoint")


def endpoint_stats_stream(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """The endpoint report kept by a stream over the log table."""
    out = progress or work_dir(spark, "endpoint_stats_stream")
    return R.endpoint_stats_stream(spark, _stream(spark, root, "logs"), f"{out}/changes", f"{out}/checkpoint")


def product_sales_stream(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """The product report kept by a stream over the purchase table."""
    out = progress or work_dir(spark, "product_sales_stream")
    return R.product_sales_stream(spark, _stream(spark, root, "transactions"), f"{out}/changes", f"{out}/checkpoint")


def log_stream_dedup(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Each distinct log row once, written by a deduplicating stream."""
    out = progress or work_dir(spark, "log_stream_dedup")
    return R.log_stream_dedup(spark, _stream(spark, root, "logs"), f"{out}/rows", f"{out}/checkpoint")


def windowed_error_stream(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Requests and errors per closed five-minute window, from a log stream."""
    out = progress or work_dir(spark, "windowed_error_stream")
    return R.windowed_error_stream(spark, _stream(spark, root, "logs"), f"{out}/windows", f"{out}/checkpoint")


def error_bursts_stream(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """Bursts of failing requests by one client, from a log stream."""
    out = progress or work_dir(spark, "error_bursts_stream")
    return bursts.error_bursts_stream(spark, _stream(spark, root, "logs"), f"{out}/bursts", f"{out}/checkpoint")


def unsold_sessions_stream(spark: SparkSession, root: str, progress: str | None = None, complete: bool = True) -> DataFrame:
    """Sessions that no purchase follows within a day, from the session and purchase streams."""
    out = progress or work_dir(spark, "unsold_sessions_stream")
    streams = (_stream(spark, root, kind) for kind in ("sessions", "transactions"))
    return unsold.unsold_sessions_stream(spark, *streams, f"{out}/rows", f"{out}/checkpoint", complete)
