"""Shop purchase reports: per-product and per-category sales, the overall total and shares.

Group keys compare exactly ('Toys' and 'toys' are different categories) and a null key is
its own group. Sums and means skip nulls; a sum over no values is null. Every report is one
hash aggregation with a partial (map-side) step, so a hot product holding a large share of
all rows is folded to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.measures import mean

PRODUCT_KEYS = ("product_id", "product_name", "category")


def _product_measures(with_quantity: bool) -> list:
    measures = [
        F.sum("total_amount").cast("double").alias("total_sales"),
        F.count("transaction_id").alias("transaction_count"),
        mean("price").alias("avg_price"),
    ]
    if with_quantity:
        measures.append(F.sum("quantity").cast("long").alias("total_quantity"))
    return measures


def product_sales_unordered(transactions: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): total_sales, transaction_count,
    avg_price (plain mean of price, not weighted by quantity) and total_quantity."""
    return transactions.groupBy(*PRODUCT_KEYS).agg(*_product_measures(True))


def order_product_report(report: DataFrame) -> DataFrame:
    """Best sellers first: total_sales descending with nulls last, ties by the keys."""
    return report.orderBy(
        F.desc_nulls_last("total_sales"), *[F.asc_nulls_first(k) for k in PRODUCT_KEYS]
    )


def product_sales(transactions: DataFrame) -> DataFrame:
    """The full per-product sales report of the batch job, best sellers first."""
    return order_product_report(product_sales_unordered(transactions))


def product_summary(transactions: DataFrame) -> DataFrame:
    """The per-product summary published on request: product_sales without quantity,
    unordered."""
    return transactions.groupBy(*PRODUCT_KEYS).agg(*_product_measures(False))


def category_sales_unordered(transactions: DataFrame) -> DataFrame:
    """Per category: total_sales and transaction_count."""
    return transactions.groupBy("category").agg(
        F.sum("total_amount").cast("double").alias("total_sales"),
        F.count("transaction_id").alias("transaction_count"),
    )


def category_sales(transactions: DataFrame) -> DataFrame:
    """Per category: total_sales and transaction_count, largest first, ties by category."""
    return category_sales_unordered(transactions).orderBy(
        F.desc_nulls_last("total_sales"), F.asc_nulls_first("category")
    )


def sales_total(transactions: DataFrame) -> DataFrame:
    """One row: the sum of all non-null total_amount values; null only if there are none."""
    return transactions.agg(F.sum("total_amount").cast("double").alias("total_sales"))


def category_share(transactions: DataFrame) -> DataFrame:
    """Each category's sales and its percentage of all sales, to one decimal.

    The overall sum is the sum over the category rows, taken as an uncorrelated scalar
    subquery over the same (unsorted) aggregation. Spark reuses that aggregation's shuffle
    for the subquery, so the purchases are scanned once, the subquery sorts nothing, and no
    window over all rows or join is needed.
    """
    unordered = category_sales_unordered(transactions)
    overall = F.nullif(unordered.agg(F.sum("total_sales")).scalar(), F.lit(0.0))
    share = F.round(F.try_divide(F.lit(100.0) * F.col("total_sales"), overall), 1)
    report = unordered.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("category"))
    return report.select("category", "total_sales", share.alias("share_pct"))


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Per calendar day of the purchase time (as written): total_sales and
    transaction_count, by day. A trend line beside the category shares."""
    return (
        transactions.groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.sum("total_amount").cast("double").alias("total_sales"),
            F.count("transaction_id").alias("transaction_count"),
        )
        .orderBy(F.asc_nulls_first("day"))
    )


def product_name_variants(transactions: DataFrame) -> DataFrame:
    """Products recorded under more than one (name, category) spelling, with each
    spelling's row count: a data-quality report for reports that group by name.

    One aggregation folds rows to spellings; a window over these few rows counts the
    spellings of each product, so the table is read once.
    """
    spellings = transactions.groupBy(*PRODUCT_KEYS).agg(F.count(F.lit(1)).alias("row_count"))
    return (
        spellings.withColumn("spelling_count", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
        .filter((F.col("spelling_count") > 1) & F.col("product_id").isNotNull())
        .select(*PRODUCT_KEYS, "row_count", "spelling_count")
        .orderBy(
            F.asc_nulls_first("product_id"),
            F.desc("row_count"),
            F.asc_nulls_first("product_name"),
            F.asc_nulls_first("category"),
        )
    )


# Equivalent SQL (DuckDB) for the reports above, over a view named shop_transactions.
PRODUCT_SALES_SQL = """
SELECT product_id, product_name, category,
       SUM(total_amount) AS total_sales,
       COUNT(transaction_id) AS transaction_count,
       AVG(price) AS avg_price,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM shop_transactions
GROUP BY product_id, product_name, category
ORDER BY total_sales DESC NULLS LAST, product_id NULLS FIRST,
         product_name NULLS FIRST, category NULLS FIRST
"""

PRODUCT_SUMMARY_SQL = """
SELECT product_id, product_name, category,
       SUM(total_amount) AS total_sales,
       COUNT(transaction_id) AS transaction_count,
       AVG(price) AS avg_price
FROM shop_transactions
GROUP BY product_id, product_name, category
"""

CATEGORY_SALES_SQL = """
SELECT category, SUM(total_amount) AS total_sales, COUNT(transaction_id) AS transaction_count
FROM shop_transactions
GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
"""

SALES_TOTAL_SQL = """
SELECT SUM(total_amount) AS total_sales FROM shop_transactions
"""

CATEGORY_SHARE_SQL = """
WITH c AS (
  SELECT category, SUM(total_amount) AS total_sales
  FROM shop_transactions GROUP BY category
), t AS (SELECT SUM(total_sales) AS overall FROM c)
SELECT category, total_sales,
       CASE WHEN overall <> 0 THEN
         CAST(ROUND(CAST(100.0 * total_sales / overall AS DECIMAL(38, 12)), 1) AS DOUBLE)
       END AS share_pct
FROM c, t
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
"""

DAILY_SALES_SQL = """
SELECT CAST(timestamp AS DATE) AS day, SUM(total_amount) AS total_sales,
       COUNT(transaction_id) AS transaction_count
FROM shop_transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PRODUCT_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT product_id, product_name, category, COUNT(*) AS row_count
  FROM shop_transactions GROUP BY product_id, product_name, category
), p AS (SELECT product_id, COUNT(*) AS spelling_count FROM s GROUP BY product_id)
SELECT s.product_id, product_name, category, row_count, spelling_count
FROM s JOIN p ON s.product_id = p.product_id
WHERE spelling_count > 1
ORDER BY s.product_id, row_count DESC, product_name NULLS FIRST, category NULLS FIRST
"""
