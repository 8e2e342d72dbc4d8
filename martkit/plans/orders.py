"""Current-orders jobs over the sales system's order header and line extracts.

The header extract holds every landed version of an order; the current state of an
order is its row with the latest ``last_edited_when``. These jobs build and change
that current-orders table, look orders up, and key the order lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions import date_lit, edit_stamp, is_current
from martkit.operators.changes import assign_keys, latest_versions
from martkit.session import run_database, task_count
from martkit.operators.edited import EditedTable
from martkit.sources.store import ConstraintError
from martkit.sources.tables import Warehouse, schema_of

# The orders the update and delete jobs change, and the fixed edit stamp they use.
CHANGED_ORDER_IDS = (17, 18, 19, 20, 1000)
EDIT_STAMP = "2016-06-30 09:00:00"


def current_orders(headers: DataFrame) -> DataFrame:
    """Each order's latest version (greatest ``last_edited_when``); copies count once."""
    return latest_versions(headers, "order_id", "last_edited_when")


def current_orders_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> EditedTable:
    """The stored current-orders table, ``name`` being ``database.table``.

    ``columns`` narrows it, for instance to the extract columns a pull carries.
    """
    schema = schema_of("order_headers")
    if columns is not None:
        schema = StructType([schema[c] for c in columns])
    return EditedTable(spark, name, schema, "order_id", "last_edited_when")


def landed_batches(headers: DataFrame) -> list[DataFrame]:
    """The header extract by the calendar year in which its rows were edited, as yearly pulls would land it."""
    years = headers.select(F.year("last_edited_when").alias("y")).where("y is not null").distinct().orderBy("y").collect()
    bounds = [date_lit(f"{r['y']}-01-01").cast("timestamp_ntz") for r in years[1:]]
    edited, batches = F.col("last_edited_when"), []
    for k in range(len(bounds) + 1):
        own = F.lit(True)
        if k:
            own = own & (edited >= bounds[k - 1])
        if k < len(bounds):
            own = own & (edited < bounds[k])
        batches.append(headers.where(own if k else F.coalesce(own, F.lit(True))))
    return batches


def upsert_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed header extracts into a new current-orders table, one after another, and read it back."""
    table = current_orders_table(spark, f"{run_database(spark, 'orders')}.current_orders")
    for batch in landed_batches(Warehouse(spark, folder).order_headers):
        result = table.merge(batch)
    return result


def stored_current_orders(spark: SparkSession, folder: str) -> EditedTable:
    """A new current-orders table that holds the folder's orders."""
    table = current_orders_table(spark, f"{run_database(spark, 'orders')}.current_orders")
    table.merge(Warehouse(spark, folder).order_headers)
    return table


def insert_orders(table: EditedTable, batch: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Add new orders stamped ``last_edited_when = now``; a known or repeated id raises ``ConstraintError``."""
    return table.insert(batch, {"last_edited_when": edit_stamp(now)})


def update_order_rows(spark: SparkSession, folder: str, ids: Sequence[int] = CHANGED_ORDER_IDS,
                      instructions: str = "Leave at the loading dock",
                      comment: str = "Delivery instructions changed by phone",
                      editor: int = 3, now: str = EDIT_STAMP) -> DataFrame:
    """Set instructions, comment, editor and edit stamp of chosen current orders; only these are written."""
    return stored_current_orders(spark, folder).update(F.col("order_id").isin(list(ids)), {
        "delivery_instructions": F.lit(instructions), "internal_comments": F.lit(comment),
        "last_edited_by": F.lit(editor), "last_edited_when": edit_stamp(now)})


def delete_order_rows(spark: SparkSession, folder: str, ids: Sequence[int] = CHANGED_ORDER_IDS,
                      condition: Column | None = None) -> DataFrame:
    """Remove the chosen current orders, or those that ``condition`` is true for; only marks of these are written."""
    chosen = F.col("order_id").isin(list(ids)) if condition is None else condition
    return stored_current_orders(spark, folder).delete(chosen)


def order_lookup(spark: SparkSession, folder: str, order_id: int | None = 17) -> DataFrame:
    """Every stored row of one order, older versions and copies included."""
    headers = Warehouse(spark, folder).order_headers
    return headers.where(F.col("order_id") == F.lit(order_id).cast("long"))


def orders_in_range(current: DataFrame, customer_id: int, lo: str, hi: str) -> DataFrame:
    """One customer's current orders with ``lo <= order_date < hi``."""
    return current.where((F.col("customer_id") == F.lit(customer_id).cast("long"))
                         & (F.col("order_date") >= date_lit(lo)) & (F.col("order_date") < date_lit(hi)))


def customer_orders_in_year(spark: SparkSession, folder: str, customer_id: int = 910,
                            lo: str = "2016-01-01", hi: str = "2017-01-01") -> DataFrame:
    """One customer's current orders placed in a calendar year.

    Only orders with some version for this customer (found by a filter that reaches
    the scan) go through the latest-version step; the customer and date filters are
    then applied to each order's latest version, so an order is judged by its
    current row.
    """
    headers = Warehouse(spark, folder).order_headers
    candidates = headers.join(
        headers.where(F.col("customer_id") == F.lit(customer_id).cast("long")).select("order_id").distinct(),
        "order_id", "left_semi")
    return orders_in_range(current_orders(candidates), customer_id, lo, hi)


def name_orders(current: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Current orders with customer and salesperson names from the current dimension versions."""
    cust = customers.where(is_current()).select("customer_id", "customer")
    emp = employees.where(is_current()).select(F.col("employee_id").alias("salesperson_id"),
                                                F.col("employee").alias("salesperson"))
    return (current.join(cust, "customer_id").join(emp, "salesperson_id")
            .select("order_id", "customer", "salesperson", "order_date", "expected_delivery_date",
                    "purchase_order_number"))


def orders_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """List current orders with the customer's and salesperson's names."""
    w = Warehouse(spark, folder)
    return name_orders(current_orders(w.order_headers), w.customer_versions, w.employee_versions)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once."""
    return lines.dropDuplicates()


def assign_line_keys(spark: SparkSession, folder: str, start: int = 1, step: int = 1) -> DataFrame:
    """Dense surrogate keys for the distinct order lines, ranked by (last edit, line id)."""
    lines = Warehouse(spark, folder).order_lines
    return assign_keys(distinct_lines(lines), ["last_edited_when", "order_line_id"], start, step, name="line_key",
                       partitions=task_count(lines))


def try_insert(table: EditedTable, batch: DataFrame, now: dt.datetime | str) -> tuple[DataFrame, str | None]:
    """Insert a batch, returning (table after the attempt, rejection reason or None)."""
    try:
        return insert_orders(table, batch, now), None
    except ConstraintError as err:
        return table.read(), str(err)


# DuckDB: each order's row with the latest edit stamp.
CURRENT_ORDERS_SQL = """
SELECT * FROM order_headers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1
"""

# DuckDB: every stored row of order 17.
ORDER_LOOKUP_SQL = "SELECT * FROM order_headers WHERE order_id = 17"

# DuckDB: customer 910's current orders placed in 2016.
CUSTOMER_ORDERS_IN_YEAR_SQL = f"""
SELECT * FROM ({CURRENT_ORDERS_SQL})
WHERE customer_id = 910 AND order_date >= DATE '2016-01-01' AND order_date < DATE '2017-01-01'
"""

# DuckDB: current orders named through current customer and employee versions.
ORDERS_WITH_NAMES_SQL = f"""
SELECT o.order_id, c.customer, e.employee AS salesperson, o.order_date, o.expected_delivery_date,
       o.purchase_order_number
FROM ({CURRENT_ORDERS_SQL}) o
JOIN customer_versions c ON c.customer_id = o.customer_id AND c.valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'
JOIN employee_versions e ON e.employee_id = o.salesperson_id AND e.valid_to = TIMESTAMP '9999-12-31 23:59:59.999999'
"""

# DuckDB: the current orders after the fixed update of orders 17-20 and 1000.
UPDATE_ORDER_ROWS_SQL = f"""
SELECT order_id, customer_id, salesperson_id, picked_by_id, contact_id, backorder_id, order_date,
       expected_delivery_date, purchase_order_number, is_undersupply_backordered, comments,
       CASE WHEN hit THEN 'Leave at the loading dock' ELSE delivery_instructions END AS delivery_instructions,
       CASE WHEN hit THEN 'Delivery instructions changed by phone' ELSE internal_comments END AS internal_comments,
       picking_completed_when,
       CASE WHEN hit THEN 3 ELSE last_edited_by END AS last_edited_by,
       CASE WHEN hit THEN TIMESTAMP '2016-06-30 09:00:00' ELSE last_edited_when END AS last_edited_when
FROM (SELECT *, coalesce(order_id IN (17, 18, 19, 20, 1000), false) AS hit FROM ({CURRENT_ORDERS_SQL}))
"""

# DuckDB: the current orders without orders 17-20 and 1000.
DELETE_ORDER_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_ORDERS_SQL}) WHERE NOT coalesce(order_id IN (17, 18, 19, 20, 1000), false)
"""

# DuckDB: distinct order lines keyed densely by (last edit, line id).
ASSIGN_LINE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_edited_when, order_line_id) AS BIGINT) AS line_key, *
FROM (SELECT DISTINCT * FROM order_lines)
"""
