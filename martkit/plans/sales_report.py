"""Sales reports to read or publish: the salesperson report with its totals, and sales by market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martkit.functions import trunc_div
from martkit.plans.reports import order_line_rows, sales_metric_columns
from martkit.session import run_database
from martkit.sources.store import StoredTable
from martkit.sources.tables import Warehouse

# Levels of the report by the number of its key columns that a row spans.
LEVELS = ("salesperson", "day", "month", "year", "all")


def month_first_date(text: str | None) -> str | None:
    """Month/day/year text such as 5/31/2016 as an ISO date; anything else raises ``ValueError``."""
    return None if text is None else dt.datetime.strptime(text, "%m/%d/%Y").date().isoformat()


def report_with_totals(rows: DataFrame) -> DataFrame:
    """Sales per date and salesperson with totals per day, month, year and overall, numbered in reading order.

    An order has one date and one salesperson, so the totals are sums of the daily rows, order
    counts included. The final numbering sees one row per salesperson and day.
    """
    daily = rows.groupBy("order_date", "salesperson_id").agg(*sales_metric_columns())
    keys = ["order_year", "order_month", "order_date", "salesperson_id"]
    daily = daily.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    totals = daily.rollup(*keys).agg(
        sum((F.grouping(k).cast("int") for k in keys[1:]), F.grouping(keys[0]).cast("int")).alias("spans"),
        *[F.sum(c).alias(c) for c in ("line_count", "order_count", "unit_price_sum", "__delivery_days")])
    # a total comes after the rows it spans
    reading = [c for k, key in enumerate(keys) for c in (F.col("spans") >= len(keys) - k, F.col(key))]
    return totals.select(
        F.row_number().over(Window.orderBy(*reading)).cast("long").alias("position"),
        F.element_at(F.array(*[F.lit(level) for level in LEVELS]), F.col("spans") + 1).alias("level"), *keys,
        "line_count", "order_count", F.col("unit_price_sum").cast(DecimalType(28, 2)).alias("unit_price_sum"),
        trunc_div(F.col("__delivery_days"), F.col("line_count")).alias("avg_delivery_days"))


def publish_sales_report(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Store the sales report in reading order, as one file, and read it back.

    ``first`` and ``last`` bound the order date, both included, as month/day/year text.
    """
    w = Warehouse(spark, folder)
    rows = order_line_rows(w.order_headers, w.order_lines, month_first_date(first), month_first_date(last))
    return StoredTable(spark, f"{run_database(spark, 'sales_report')}.sales_report", key=("position",)).commit(report_with_totals(rows))


def by_market(fact: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly sales per sales territory and customer category; every fact row counts exactly once.

    Rows whose customer or city the dimension lacks count as the Unknown member: ``N/A``, customer 0.
    """
    customers = customers.groupBy(F.col("customer_key").alias("of_customer")).agg(F.min(F.struct("customer_id", "category")).alias("c"))
    cities = cities.groupBy(F.col("city_key").alias("of_city")).agg(F.min(F.struct("sales_territory")).alias("t"))
    rows = (fact.join(cities, F.col("city_key") == F.col("of_city"), "left")
            .join(customers, F.col("customer_key") == F.col("of_customer"), "left"))
    known = lambda value, found, unknown: F.when(F.col(found).isNull(), F.lit(unknown)).otherwise(F.col(value))
    return (rows.withColumn("customer_id", known("c.customer_id", "of_customer", 0))
            .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                     known("t.sales_territory", "of_city", "N/A").alias("sales_territory"),
                     known("c.category", "of_customer", "N/A").alias("category"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_id").alias("distinct_orders"),
                 F.count_distinct("customer_id").alias("distinct_customers"), F.sum("quantity").cast("long").alias("quantity_total"),
                 *[F.sum(c).cast(DecimalType(28, 2)).alias(c) for c in ("total_excluding_tax", "tax_amount")]))


def sales_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales by sales territory and customer category over the whole fact."""
    w = Warehouse(spark, folder)
    return by_market(w.order_fact, w.customer_versions, w.city_versions)


# DuckDB: the sales report over all order dates.
PUBLISH_SALES_REPORT_SQL = """
WITH o AS (SELECT * FROM order_headers
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
r AS (SELECT year(order_date) AS y, month(order_date) AS m, order_date AS d, salesperson_id AS p, o.order_id, l.unit_price,
             date_diff('day', order_date, expected_delivery_date) AS days
      FROM o JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = o.order_id),
t AS (SELECT y, m, d, p, grouping(y) AS gy, grouping(m) AS gm, grouping(d) AS gd, grouping(p) AS gp, COUNT(*) AS line_count,
             COUNT(DISTINCT order_id) AS order_count, SUM(unit_price) AS unit_price_sum, SUM(days) AS days
      FROM r GROUP BY ROLLUP (y, m, d, p))
SELECT row_number() OVER (ORDER BY gy, y, gm, m, gd, d, gp, p) AS position,
       CASE gy + gm + gd + gp WHEN 0 THEN 'salesperson' WHEN 1 THEN 'day' WHEN 2 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(y AS INT) AS order_year, CAST(m AS INT) AS order_month, d AS order_date, p AS salesperson_id, line_count, order_count,
       CAST(unit_price_sum AS DECIMAL(28,2)) AS unit_price_sum, CAST(trunc(days / line_count) AS BIGINT) AS avg_delivery_days
FROM t
"""

# DuckDB: monthly sales by territory and category.
SALES_BY_MARKET_SQL = """
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       CASE WHEN t.city_key IS NULL THEN 'N/A' ELSE t.sales_territory END AS sales_territory,
       CASE WHEN c.customer_key IS NULL THEN 'N/A' ELSE c.category END AS category, COUNT(*) AS row_count,
       COUNT(DISTINCT order_id) AS distinct_orders,
       COUNT(DISTINCT CASE WHEN c.customer_key IS NULL THEN 0 ELSE c.customer_id END) AS distinct_customers,
       CAST(SUM(quantity) AS BIGINT) AS quantity_total, CAST(SUM(total_excluding_tax) AS DECIMAL(28,2)) AS total_excluding_tax,
       CAST(SUM(tax_amount) AS DECIMAL(28,2)) AS tax_amount
FROM order_fact f LEFT JOIN (SELECT DISTINCT * FROM customer_versions) c ON c.customer_key = f.customer_key
LEFT JOIN (SELECT DISTINCT * FROM city_versions) t ON t.city_key = f.city_key
GROUP BY 1, 2, 3, 4
"""
