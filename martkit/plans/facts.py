"""Queries over the order fact: period totals, extent, yearly sizes, previews, snapshot joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martkit.functions import date_lit
from martkit.sources.tables import Warehouse


def period_totals_of(fact: DataFrame, lo: str, hi: str) -> DataFrame:
    """Ungrouped unit price and total-including-tax sums with the row count over ``[lo, hi)``."""
    rows = fact.where((F.col("order_date") >= date_lit(lo)) & (F.col("order_date") < date_lit(hi)))
    return rows.agg(
        F.sum("unit_price").cast(DecimalType(28, 2)).alias("unit_price_sum"),
        F.sum("total_including_tax").cast(DecimalType(28, 2)).alias("total_including_tax_sum"),
        F.count(F.lit(1)).alias("row_count"),
    )


def period_totals(spark: SparkSession, folder: str, lo: str = "2014-01-01", hi: str = "2014-02-01") -> DataFrame:
    """Totals of January 2014, the upper bound excluded."""
    return period_totals_of(Warehouse(spark, folder).order_fact, lo, hi)


def extent(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Row count with the smallest and largest value of a date column."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.min(col).alias(f"min_{col}"),
                  F.max(col).alias(f"max_{col}"))


def fact_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and order date extent of the whole fact, from the statistics in its files' footers.

    Only Spark's newer file reader pushes aggregates there, so the query runs in a session of its own that uses it.
    It needs statistics in every file, which a column that is never null has.
    """
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return extent(Warehouse(footers, folder).order_fact)


def rows_per_year_of(fact: DataFrame) -> DataFrame:
    """Fact rows per calendar year of the order date."""
    return fact.groupBy(F.year("order_date").alias("order_year")).agg(F.count(F.lit(1)).alias("row_count"))


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per order year, to size yearly partitions."""
    return rows_per_year_of(Warehouse(spark, folder).order_fact)


def preview(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def fact_preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Any 100 rows of the order fact, to look at its shape."""
    return preview(Warehouse(spark, folder).order_fact, n)


def join_snapshot(holdings: DataFrame, items: DataFrame) -> DataFrame:
    """Stock holdings joined to their stock item rows; the key once, both lineage keys renamed."""
    h = holdings.withColumnRenamed("lineage_key", "holding_lineage_key")
    i = items.withColumnRenamed("lineage_key", "item_lineage_key")
    return h.join(i, "stock_item_key")


def stock_holding_items(spark: SparkSession, folder: str) -> DataFrame:
    """The stock-on-hand snapshot with every column of its stock items."""
    w = Warehouse(spark, folder)
    return join_snapshot(w.stock_holdings, w.stock_item_versions)


# DuckDB: January 2014 totals.
PERIOD_TOTALS_SQL = """
SELECT CAST(SUM(unit_price) AS DECIMAL(28,2)) AS unit_price_sum,
       CAST(SUM(total_including_tax) AS DECIMAL(28,2)) AS total_including_tax_sum, COUNT(*) AS row_count
FROM order_fact WHERE order_date >= DATE '2014-01-01' AND order_date < DATE '2014-02-01'
"""

# DuckDB: the fact's row count and order date extent.
FACT_EXTENT_SQL = """
SELECT COUNT(*) AS row_count, MIN(order_date) AS min_order_date, MAX(order_date) AS max_order_date
FROM order_fact
"""

# DuckDB: rows per order year.
ROWS_PER_YEAR_SQL = """
SELECT CAST(year(order_date) AS INT) AS order_year, COUNT(*) AS row_count FROM order_fact GROUP BY 1
"""

# DuckDB: holdings joined to their items.
STOCK_HOLDING_ITEMS_SQL = """
SELECT h.stock_item_key, h.quantity_on_hand, h.bin_location, h.last_stocktake_quantity, h.last_cost_price,
       h.reorder_level, h.target_stock_level, h.lineage_key AS holding_lineage_key, i.stock_item_id,
       i.stock_item, i.color, i.selling_package, i.buying_package, i.brand, i.size, i.lead_time_days,
       i.quantity_per_outer, i.is_chiller_stock, i.barcode, i.tax_rate, i.unit_price,
       i.recommended_retail_price, i.typical_weight_per_unit, i.valid_from, i.valid_to,
       i.lineage_key AS item_lineage_key
FROM stock_holdings h JOIN stock_item_versions i ON h.stock_item_key = i.stock_item_key
"""


def below_reorder_level(holdings: DataFrame, items: DataFrame) -> DataFrame:
    """Stock items whose quantity on hand is below their reorder level, with the shortfall.

    The shortfall is what brings the holding back up to its target level.
    """
    low = holdings.where(F.col("quantity_on_hand") < F.col("reorder_level"))
    named = low.join(items.select("stock_item_key", "stock_item"), "stock_item_key")
    return named.select("stock_item_key", "stock_item", "quantity_on_hand", "reorder_level", "target_stock_level",
                        (F.col("target_stock_level") - F.col("quantity_on_hand")).alias("shortfall"))


def stock_below_reorder_level(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock holdings below their reorder level."""
    w = Warehouse(spark, folder)
    return below_reorder_level(w.stock_holdings, w.stock_item_versions)


# DuckDB: holdings below their reorder level.
STOCK_BELOW_REORDER_LEVEL_SQL = """
SELECT h.stock_item_key, i.stock_item, h.quantity_on_hand, h.reorder_level, h.target_stock_level,
       h.target_stock_level - h.quantity_on_hand AS shortfall
FROM stock_holdings h JOIN stock_item_versions i ON i.stock_item_key = h.stock_item_key
WHERE h.quantity_on_hand < h.reorder_level
"""
