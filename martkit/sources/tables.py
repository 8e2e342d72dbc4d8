"""Declared schemas of the warehouse tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps every job's types
fixed even when a file was written by another tool, and lets Spark skip the footer
scan that inference needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The order fact's columns, in stored order.
FACT_COLUMNS = (
    "order_key", "city_key", "customer_key", "stock_item_key", "order_date", "picked_date",
    "salesperson_key", "picker_key", "order_id", "backorder_id", "description", "package",
    "quantity", "unit_price", "tax_rate", "total_excluding_tax", "tax_amount",
    "total_including_tax", "lineage_key",
)

# The order header's columns, in stored order.
HEADER_COLUMNS = (
    "order_id", "customer_id", "salesperson_id", "picked_by_id", "contact_id", "backorder_id",
    "order_date", "expected_delivery_date", "purchase_order_number", "is_undersupply_backordered",
    "comments", "delivery_instructions", "internal_comments", "picking_completed_when",
    "last_edited_by", "last_edited_when",
)

# The thirteen header columns an extract pulls: the header without its free text.
EXTRACT_COLUMNS = tuple(
    c for c in HEADER_COLUMNS if c not in ("comments", "delivery_instructions", "internal_comments")
)

# Declared schemas of the warehouse tables.
SCHEMAS: dict[str, str] = {
    "order_fact": (
        "order_key BIGINT, city_key BIGINT, customer_key BIGINT, stock_item_key BIGINT, "
        "order_date DATE, picked_date DATE, salesperson_key BIGINT, picker_key BIGINT, "
        "order_id BIGINT, backorder_id BIGINT, description STRING, package STRING, quantity INT, "
        "unit_price DECIMAL(18,2), tax_rate DECIMAL(18,3), total_excluding_tax DECIMAL(18,2), "
        "tax_amount DECIMAL(18,2), total_including_tax DECIMAL(18,2), lineage_key INT"
    ),
    "order_headers": (
        "order_id BIGINT, customer_id BIGINT, salesperson_id INT, picked_by_id INT, "
        "contact_id BIGINT, backorder_id BIGINT, order_date DATE, expected_delivery_date DATE, "
        "purchase_order_number STRING, is_undersupply_backordered BOOLEAN, comments STRING, "
        "delivery_instructions STRING, internal_comments STRING, "
        "picking_completed_when TIMESTAMP_NTZ, last_edited_by INT, last_edited_when TIMESTAMP_NTZ"
    ),
    "order_lines": (
        "order_line_id BIGINT, order_id BIGINT, stock_item_id INT, description STRING, "
        "package_type STRING, quantity INT, unit_price DECIMAL(18,2), tax_rate DECIMAL(18,3), "
        "picked_quantity INT, picking_completed_when TIMESTAMP_NTZ, last_edited_by INT, "
        "last_edited_when TIMESTAMP_NTZ"
    ),
    "customer_versions": (
        "customer_key BIGINT, customer_id BIGINT, customer STRING, bill_to_customer STRING, "
        "category STRING, buying_group STRING, primary_contact STRING, postal_code STRING, "
        "city_id INT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, lineage_key INT"
    ),
    "city_versions": (
        "city_key BIGINT, city_id INT, city STRING, state_province STRING, country STRING, "
        "sales_territory STRING, latest_recorded_population BIGINT, valid_from TIMESTAMP_NTZ, "
        "valid_to TIMESTAMP_NTZ, lineage_key INT"
    ),
    "employee_versions": (
        "employee_key BIGINT, employee_id INT, employee STRING, preferred_name STRING, "
        "is_salesperson BOOLEAN, photo BINARY, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
        "lineage_key INT"
    ),
    "stock_item_versions": (
        "stock_item_key BIGINT, stock_item_id INT, stock_item STRING, color STRING, "
        "selling_package STRING, buying_package STRING, brand STRING, size STRING, "
        "lead_time_days INT, quantity_per_outer INT, is_chiller_stock BOOLEAN, barcode STRING, "
        "tax_rate DECIMAL(18,3), unit_price DECIMAL(18,2), recommended_retail_price DECIMAL(18,2), "
        "typical_weight_per_unit DECIMAL(18,3), valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, "
        "lineage_key INT"
    ),
    "stock_holdings": (
        "stock_item_key BIGINT, quantity_on_hand INT, bin_location STRING, "
        "last_stocktake_quantity INT, last_cost_price DECIMAL(18,2), reorder_level INT, "
        "target_stock_level INT, lineage_key INT"
    ),
    "calendar_days": (
        "calendar_date DATE, day_number INT, day_name STRING, calendar_month_number INT, "
        "calendar_month_label STRING, month_name STRING, short_month STRING, calendar_year INT, "
        "fiscal_month_number INT, fiscal_year INT, iso_week_number INT"
    ),
    "prospect_list": (
        "id BIGINT, name STRING, address STRING, zip_code STRING, phone STRING, city STRING, "
        "country STRING, notes STRING, sid SMALLINT"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a warehouse table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    """Where a table lives inside a warehouse folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table from ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


class Warehouse:
    """The warehouse tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
