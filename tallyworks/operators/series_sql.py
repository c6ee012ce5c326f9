"""Equivalent SQL (DuckDB) for the chart series built in :mod:`tallyworks.operators.series`."""

SALES_BAR_SERIES_SQL = """
WITH p AS (
  SELECT product_id, product_name, category, SUM(total_amount) AS total_sales
  FROM shop_transactions GROUP BY product_id, product_name, category
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, product_id NULLS FIRST,
                                        product_name NULLS FIRST, category NULLS FIRST) - 1 AS pos
  FROM p
)
SELECT CAST(pos AS INTEGER) AS position, COALESCE(product_name, '') AS label,
       COALESCE(total_sales, 0.0) AS value
FROM r WHERE pos < 20 ORDER BY pos
"""

CATEGORY_PIE_SERIES_SQL = """
WITH c AS (
  SELECT category, SUM(total_amount) AS total_sales FROM shop_transactions GROUP BY category
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST) - 1 AS pos
  FROM c
)
SELECT CAST(pos AS INTEGER) AS position,
       COALESCE(category, '项目' || CAST(pos AS VARCHAR)) AS name,
       COALESCE(total_sales, 0.0) AS value
FROM r WHERE pos < 10 ORDER BY pos
"""

REQUEST_LINE_SERIES_SQL = """
WITH h AS (
  SELECT CAST(hour(timestamp) AS INTEGER) AS hour, COUNT(log_id) AS request_count
  FROM access_logs GROUP BY 1
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY hour NULLS FIRST) - 1 AS pos FROM h)
SELECT CAST(pos AS INTEGER) AS position, hour, COALESCE(request_count, 0) AS value
FROM r WHERE pos < 20 ORDER BY pos
"""
