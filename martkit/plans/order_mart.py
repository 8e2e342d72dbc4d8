"""The order fact as one wide table that other jobs find by name, and orders stored as single records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.fact_load import current_lines
from martkit.plans.orders import CURRENT_ORDERS_SQL, current_orders
from martkit.session import run_database, task_count
from martkit.sources.store import StoredTable
from martkit.sources.tables import Warehouse

MART_COLUMNS = (
    "order_key", "order_id", "order_date", "fiscal_year", "picked_date", "customer_id", "customer", "category", "buying_group", "city",
    "state_province", "sales_territory", "salesperson", "picker", "stock_item_id", "stock_item", "brand", "quantity",
    "total_excluding_tax", "tax_amount", "total_including_tax")


def named(rows: DataFrame, key: str, dim: DataFrame, dim_key: str, fields: dict[str, str], null_is_unknown: bool = True) -> DataFrame:
    """Add dimension columns (source to new name) of each row's key; a key that the dimension lacks counts as member 0.

    Of repeated dimension keys one counts, so no row is doubled. Member 0 is a single row and goes into the plan as values.
    """
    members = dim.groupBy(F.col(dim_key).alias("__key")).agg(F.max(F.struct(*[F.col(c).alias(n) for c, n in fields.items()])).alias("__member"))
    unknown = members.where("__key = 0").select("__member.*").first()
    kinds = members.schema["__member"].dataType
    values = F.struct(*[F.lit(unknown and unknown[f.name]).cast(f.dataType).alias(f.name) for f in kinds])
    member: Column = F.when(F.col("__key").isNotNull(), F.col("__member"))
    member = member.when(F.lit(null_is_unknown) | F.col(key).isNotNull(), values)
    joined = rows.join(members, rows[key] == members["__key"], "left").withColumn("__found", member)
    return joined.select(*rows.columns, *[F.col("__found")[n].alias(n) for n in fields.values()])


def mart_rows(w: Warehouse) -> DataFrame:
    """One row per fact row with the names and groups that its dimension keys stand for."""
    same = lambda *columns: {c: c for c in columns}
    rows = named(w.order_fact, "customer_key", w.customer_versions, "customer_key", same("customer_id", "customer", "category", "buying_group"))
    rows = named(rows, "city_key", w.city_versions, "city_key", same("city", "state_province", "sales_territory"))
    rows = named(rows, "salesperson_key", w.employee_versions, "employee_key", {"employee": "salesperson"})
    rows = named(rows, "picker_key", w.employee_versions, "employee_key", {"employee": "picker"}, null_is_unknown=False)
    rows = named(rows, "stock_item_key", w.stock_item_versions, "stock_item_key", same("stock_item_id", "stock_item", "brand"))
    years = w.calendar_days.groupBy(F.col("calendar_date").alias("order_date")).agg(F.max("fiscal_year").alias("fiscal_year"))
    return rows.join(years, "order_date", "left").select(*MART_COLUMNS)


def publish_order_mart(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Store the wide table as ``order_mart`` in a database of reports, by default a new one, and read it back by name.

    A rerun replaces the table in one step, and one that fails leaves it as it was.
    """
    database = database or run_database(spark, "reports")
    return StoredTable(spark, f"{database}.order_mart").commit(mart_rows(Warehouse(spark, folder)))


ORDER_COLUMNS = ("order_id", "customer_id", "salesperson_id", "order_date", "expected_delivery_date", "purchase_order_number",
                 "delivery_instructions", "picking_completed_when")
LINE_COLUMNS = ("order_line_id", "stock_item_id", "description", "quantity", "unit_price", "picked_quantity")


def order_records(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each current order with its current lines in one row."""
    line = F.struct(*LINE_COLUMNS)
    listed = current_lines(lines).groupBy(F.col("order_id").alias("__of")).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    joined = current_orders(headers).join(listed, F.col("order_id") == F.col("__of"), "left")
    joined = joined.withColumn("lines", F.coalesce("lines", F.array().cast(listed.schema["lines"].dataType)))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + F.coalesce(x["quantity"], F.lit(0)))
    return joined.select(*ORDER_COLUMNS, F.size("lines").alias("line_count"), total.alias("quantity_total"), "lines")


def build_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store all orders with their lines, sorted by order id so that a lookup reads one file and few of its rows.

    The files' ranges and Bloom filters of the id let a lookup pass over all files that can't hold it.
    """
    w = Warehouse(spark, folder)
    records = order_records(w.order_headers, w.order_lines)
    table = StoredTable(spark, f"{run_database(spark, 'enquiries')}.order_records", key=("order_id",))
    return table.commit(records.repartitionByRange(task_count(w.order_lines), "order_id").sortWithinPartitions("order_id"))


def _named_sql(table: str, key: str, of: str) -> str:
    member = f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"
    return (f"LEFT JOIN {member} {of} ON {of}.{key} = CASE WHEN f.{of}_key IN (SELECT {key} FROM {table}) THEN f.{of}_key "
            f"WHEN {'f.picker_key IS NOT NULL' if of == 'picker' else 'true'} THEN 0 END")


# DuckDB: the fact with the members that its keys name.
PUBLISH_ORDER_MART_SQL = f"""
SELECT f.order_key, f.order_id, f.order_date, d.fiscal_year, f.picked_date, customer.customer_id, customer.customer, customer.category,
       customer.buying_group, city.city, city.state_province, city.sales_territory, salesperson.employee, picker.employee,
       stock_item.stock_item_id, stock_item.stock_item, stock_item.brand, f.quantity, f.total_excluding_tax, f.tax_amount,
       f.total_including_tax
FROM order_fact f {_named_sql('customer_versions', 'customer_key', 'customer')} {_named_sql('city_versions', 'city_key', 'city')}
{_named_sql('employee_versions', 'employee_key', 'salesperson')} {_named_sql('employee_versions', 'employee_key', 'picker')}
{_named_sql('stock_item_versions', 'stock_item_key', 'stock_item')}
LEFT JOIN (SELECT calendar_date, max(fiscal_year) AS fiscal_year FROM calendar_days GROUP BY 1) d ON d.calendar_date = f.order_date
"""

# DuckDB: current orders with a list of their current lines.
BUILD_ORDER_RECORDS_SQL = f"""
WITH l AS (SELECT order_id, count(*) AS n, sum(quantity) AS q, list(({', '.join(LINE_COLUMNS)}) ORDER BY order_line_id) AS lines
           FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
           GROUP BY order_id)
SELECT {', '.join(f'o.{c}' for c in ORDER_COLUMNS)}, coalesce(n, 0), CAST(coalesce(q, 0) AS BIGINT), coalesce(lines, [])
FROM ({CURRENT_ORDERS_SQL}) o LEFT JOIN l ON l.order_id = o.order_id
"""
