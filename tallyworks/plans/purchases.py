"""Cleaning raw purchases before they are reported, and merging corrections into them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.schemas import DATASETS, FILE_PREFIXES
from tallyworks.sinks.files import write_parquet
from tallyworks.sinks.result_tables import ParquetResultTables
from tallyworks.sources.csv_text import parse_csv_column
from tallyworks.sources.store import choose_copies
from tallyworks.workspace import stage


def main_spellings(rows: DataFrame, column: str) -> DataFrame:
    """Each product's most frequent non-null value of ``column``, ties to the first in code point order."""
    counts = rows.where(F.col(column).isNotNull()).groupBy("product_id", column).agg(F.count("*").alias("n"))
    return counts.groupBy("product_id").agg(F.min(F.struct(-F.col("n"), F.col(column).alias("value"))).alias("best")).select("product_id", F.col("best.value").alias(f"main_{column}"))


def clean_purchases_job(transactions: DataFrame, out: str) -> DataFrame:
    """One row for each usable purchase, under its product's main name and category.

    Rows equal in every column count once. Of these, rows without a transaction_id or amount
    are set aside as 'missing', and rows whose transaction_id another row has as 'conflict'.
    Replaces ``<out>/purchases`` and ``<out>/rejected`` (rows as they were, with reason), both
    Parquet, and returns the cleaned purchases. May run again after a stop.
    """
    spark = transactions.sparkSession
    kept = stage(spark, transactions.distinct(), "distinct-purchases")
    reused = kept.where("transaction_id IS NOT NULL").groupBy("transaction_id").count().where("count > 1")
    reused = reused.select("transaction_id", F.lit(True).alias("reused"))
    reason = F.expr("CASE WHEN transaction_id IS NULL OR total_amount IS NULL OR isnan(total_amount) THEN 'missing' WHEN reused THEN 'conflict' END")
    judged = kept.join(reused, "transaction_id", "left").withColumn("reason", reason)
    write_parquet(judged.where("reason IS NOT NULL").select(*transactions.columns, "reason"), f"{out}/rejected")
    usable = judged.where("reason IS NULL").select(transactions.columns)
    for column in ("product_name", "category"):
        usable = usable.join(main_spellings(kept, column), "product_id", "left").withColumn(column, F.col(f"main_{column}"))
    write_parquet(usable.select(transactions.columns), f"{out}/purchases")
    return spark.read.parquet(f"{out}/purchases")


def merge_purchase_files(purchases: DataFrame, files: DataFrame, tables: ParquetResultTables, rejected: str, table: str = "purchases") -> DataFrame:
    """``purchases`` after the rows of all stored purchase files: known transactions replaced, new ones added.

    Of several file rows for one transaction, the one of the latest file counts, then the one of the highest
    file_id, then the last. It replaces all earlier rows of the transaction whole. File rows
    without a transaction_id go to the folder ``rejected``. The result becomes ``table`` of
    ``tables`` in one commit; until then, readers see the old table. A second run changes nothing.
    """
    spark = purchases.sparkSession
    chosen = choose_copies(files.where(F.col("file_name").startswith(FILE_PREFIXES["transactions"])))
    place = ("modified_at", "file_id", "line_number")
    # CSV text is costly to parse, so its rows are written once and read three times.
    rows = stage(spark, parse_csv_column(chosen, DATASETS["transactions"], keep=("store", "file_name", *place[:2])), "purchase-files")
    write_parquet(rows.where("transaction_id IS NULL"), rejected)
    latest = rows.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.max_by(F.struct(*purchases.columns), F.struct(*place)).alias("row"))
    kept = purchases.join(latest.select("transaction_id"), "transaction_id", "left_anti").select(purchases.columns)
    tables.replace_table(kept.unionByName(latest.select("row.*")), table)
    return tables.read(spark, table)


# Equivalent SQL (DuckDB) over a view named shop_transactions.
CLEAN_PURCHASES_SQL = """
WITH k AS (SELECT DISTINCT * FROM shop_transactions),
     pn AS (SELECT product_id, product_name, COUNT(*) AS n FROM k WHERE product_name IS NOT NULL GROUP BY 1, 2),
     pc AS (SELECT product_id, category, COUNT(*) AS n FROM k WHERE category IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY n DESC, product_name) AS place FROM pn),
     c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY n DESC, category) AS place FROM pc),
     u AS (SELECT *, COUNT(*) OVER (PARTITION BY transaction_id) AS copies FROM k)
SELECT transaction_id, user_id, u.product_id, n.product_name, c.category, quantity, price, total_amount, "timestamp"
FROM u LEFT JOIN n ON n.product_id = u.product_id AND n.place = 1 LEFT JOIN c ON c.product_id = u.product_id AND c.place = 1
WHERE transaction_id IS NOT NULL AND total_amount IS NOT NULL AND NOT ISNAN(total_amount) AND copies = 1
"""
