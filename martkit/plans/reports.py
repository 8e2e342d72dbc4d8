"""Salesperson reports over current orders and their lines, and month-over-month sales.

Current orders and distinct lines are both hash-partitioned on ``order_id`` (the
latest-version window and an explicit repartition before the line de-duplication),
so their join adds no further shuffle. The per-day aggregates are partial
aggregates before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martkit.functions import date_lit, days_between, distinct_estimate, trunc_div
from martkit.operators.quality import store_or_keep, write_checked
from martkit.plans.orders import current_orders
from martkit.session import run_database
from martkit.sources.store import StoredTable
from martkit.sources.tables import Warehouse

# Order line columns carried into the joined rows (prefixed ``line_``).
LINE_COLUMNS = ("order_line_id", "stock_item_id", "description", "package_type", "quantity", "unit_price",
                "tax_rate", "picked_quantity", "picking_completed_when", "last_edited_by", "last_edited_when")

# Declared types of the stored daily sales table.
DAILY_SALES_SCHEMA = (
    "order_date DATE, salesperson_id INT, line_count INT, order_count INT, "
    "unit_price_sum DECIMAL(18,2), avg_delivery_days DECIMAL(10,2)"
)


def order_line_rows(headers: DataFrame, lines: DataFrame, first: str | None = None,
                    last: str | None = None) -> DataFrame:
    """Current orders joined to their distinct lines, optionally with ``first <= order_date <= last``.

    Line columns are prefixed ``line_`` so they do not clash with header columns.
    Orders without lines and lines without an order drop out of the inner join.
    With a date range, headers and lines are first cut down to orders that have any
    version in the range (a semi-join on a filter that reaches the scan), so only
    those orders' versions and lines are shuffled; the range is then applied to each
    order's latest version.
    """
    in_range = F.lit(True)
    if first is not None:
        in_range = in_range & (F.col("order_date") >= date_lit(first))
    if last is not None:
        in_range = in_range & (F.col("order_date") <= date_lit(last))
    if first is not None or last is not None:
        candidates = headers.where(in_range).select("order_id").distinct()
        headers = headers.join(candidates, "order_id", "left_semi")
        lines = lines.join(candidates, "order_id", "left_semi")
    orders = current_orders(headers).where(in_range)
    once = lines.repartition("order_id").dropDuplicates()
    renamed = once.select("order_id", *[F.col(c).alias(f"line_{c}") for c in LINE_COLUMNS])
    return orders.join(renamed, "order_id")


def sales_metric_columns(approx_lg_k: int | None = None) -> list[Column]:
    """Line count, distinct orders, unit price sum (quantity ignored) and line-weighted delivery days."""
    orders = distinct_estimate("order_id", approx_lg_k) if approx_lg_k else F.count_distinct("order_id")
    return [
        F.count(F.lit(1)).alias("line_count"),
        orders.alias("order_count"),
        F.sum("line_unit_price").cast(DecimalType(28, 2)).alias("unit_price_sum"),
        F.sum(days_between(F.col("order_date"), F.col("expected_delivery_date"))).alias("__delivery_days"),
    ]


def finish_sales(df: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    return df.select(*keys, "line_count", "order_count", "unit_price_sum",
                     trunc_div(F.col("__delivery_days"), F.col("line_count")).alias("avg_delivery_days"),
                     *extra)


def sales_by_day(rows: DataFrame) -> DataFrame:
    """Sales metrics per order date and salesperson."""
    keys = ["order_date", "salesperson_id"]
    return finish_sales(rows.groupBy(*keys).agg(*sales_metric_columns()), keys)


def sales_daily(spark: SparkSession, folder: str, first: str = "2016-05-01",
                last: str = "2016-05-31") -> DataFrame:
    """Sales metrics per order date and salesperson for a closed date range."""
    w = Warehouse(spark, folder)
    return sales_by_day(order_line_rows(w.order_headers, w.order_lines, first, last))


def sales_monthly(spark: SparkSession, folder: str, first: str = "2016-01-01",
                  last: str = "2016-12-31") -> DataFrame:
    """Sales metrics per calendar year, month and salesperson (distinct orders within the month)."""
    w = Warehouse(spark, folder)
    rows = order_line_rows(w.order_headers, w.order_lines, first, last)
    keyed = rows.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
    keys = ["order_year", "order_month", "salesperson_id"]
    return finish_sales(keyed.groupBy(*keys).agg(*sales_metric_columns()), keys)


# Scorecard columns beyond the four daily sales metrics, in output order.
SCORECARD_EXTRA = ("backorder_lines", "distinct_contacts", "edited_after_delivery", "distinct_items",
                   "avg_tax_rate", "picked_quantity", "latest_line_edit")


def scorecard(rows: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """The daily sales metrics plus backorders, contacts, late edits, items, tax rate, picks, last edit.

    ``edited_after_delivery`` compares the order's edit stamp with midnight starting
    the expected delivery date, so an edit later that day counts. The mean tax rate
    is the exact sum of thousandths divided once, so it does not depend on the order
    in which partial sums meet. With
    ``approx_lg_k`` the three distinct counts are HLL sketch estimates, so no
    Expand of the rows per distinct column is needed.
    """
    def distinct(c: str) -> Column:
        return distinct_estimate(c, approx_lg_k) if approx_lg_k else F.count_distinct(c)

    keys = ["order_date", "salesperson_id"]
    grouped = rows.groupBy(*keys).agg(
        *sales_metric_columns(approx_lg_k),
        F.count("backorder_id").alias("backorder_lines"),
        distinct("contact_id").alias("distinct_contacts"),
        F.count_if(F.col("last_edited_when") > F.col("expected_delivery_date").cast("timestamp_ntz"))
        .alias("edited_after_delivery"),
        distinct("line_stock_item_id").alias("distinct_items"),
        (F.sum(F.col("line_tax_rate") * 1000).cast("long").cast("double")
         / (F.count("line_tax_rate").cast("double") * 1000.0)).alias("avg_tax_rate"),
        F.sum("line_picked_quantity").cast("long").alias("picked_quantity"),
        F.max("line_last_edited_when").alias("latest_line_edit"),
    )
    return finish_sales(grouped, keys, list(SCORECARD_EXTRA))


def sales_scorecard(spark: SparkSession, folder: str, first: str = "2016-05-01",
                    last: str = "2016-05-31") -> DataFrame:
    """Daily salesperson scorecard over a closed date range."""
    w = Warehouse(spark, folder)
    return scorecard(order_line_rows(w.order_headers, w.order_lines, first, last))


def sales_scorecard_approx(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Daily salesperson scorecard over every order date, distinct counts estimated."""
    w = Warehouse(spark, folder)
    return scorecard(order_line_rows(w.order_headers, w.order_lines), approx_lg_k=lg_k)


def store_daily_sales(table: StoredTable, rows: DataFrame) -> DataFrame:
    """Check and store the daily sales metrics; raises ``ConstraintError`` and writes nothing
    when a key repeats, a value is null (a day whose unit prices are all null) or does not fit."""
    table.create()
    return write_checked(table, sales_by_day(rows))


def materialize_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily sales metrics for every order date in the keyed daily sales table.

    Returns the stored table read back: the new rows, or the table as it was before
    when the batch broke a rule.
    """
    w = Warehouse(spark, folder)
    table = StoredTable(spark, f"{run_database(spark, 'daily_sales')}.daily_sales", DAILY_SALES_SCHEMA,
                        key=("order_date", "salesperson_id"))
    return store_or_keep(table, lambda: store_daily_sales(table, order_line_rows(w.order_headers, w.order_lines)))


def month_sales(fact: DataFrame, current: tuple[str, str], previous: tuple[str, str]) -> DataFrame:
    """Per salesperson: row counts and sums of quantity x unit price in two half-open months.

    One scan of both months with conditional sums; no join of raw rows.
    """
    lo = min(current[0], previous[0])
    hi = max(current[1], previous[1])
    value = F.col("quantity") * F.col("unit_price")
    in_cur = (F.col("order_date") >= date_lit(current[0])) & (F.col("order_date") < date_lit(current[1]))
    in_prev = (F.col("order_date") >= date_lit(previous[0])) & (F.col("order_date") < date_lit(previous[1]))
    rows = fact.where((F.col("order_date") >= date_lit(lo)) & (F.col("order_date") < date_lit(hi)))
    return rows.where(in_cur | in_prev).groupBy("salesperson_key").agg(
        F.count_if(in_cur).alias("n_cur"),
        F.count_if(in_prev).alias("n_prev"),
        F.sum(F.when(in_cur, value)).alias("s_cur"),
        F.sum(F.when(in_prev, value)).alias("s_prev"),
    )


def period_over_period(fact: DataFrame, current: tuple[str, str], previous: tuple[str, str],
                       pairwise: bool = False) -> DataFrame:
    """Sales value this month and last, their difference and the rows behind them, per salesperson.

    By default the true monthly totals (0 for a month without rows) and
    ``n_cur + n_prev`` data points, for salespeople with rows in either month.
    ``pairwise=True`` reproduces a row-by-row pairing of the two months on
    salesperson: each month's sum multiplied by the other month's row count, and
    ``n_cur * n_prev`` points, only for salespeople present in both months.
    """
    m = month_sales(fact, current, previous)
    money = DecimalType(38, 2)
    if pairwise:
        m = m.where((F.col("n_cur") > 0) & (F.col("n_prev") > 0))
        last = (F.col("s_prev") * F.col("n_cur")).cast(money)
        this = (F.col("s_cur") * F.col("n_prev")).cast(money)
        points = F.col("n_cur") * F.col("n_prev")
    else:
        last = F.coalesce(F.col("s_prev"), F.lit(0)).cast(money)
        this = F.coalesce(F.col("s_cur"), F.lit(0)).cast(money)
        points = F.col("n_cur") + F.col("n_prev")
    return m.select(
        "salesperson_key",
        last.alias("sales_last_month"),
        this.alias("sales_this_month"),
        (this - last).cast(money).alias("sales_delta"),
        points.cast("long").alias("data_points"),
    )


# The half-open months the month-over-month report compares: May 2013 against April 2013.
MAY_2013 = ("2013-05-01", "2013-06-01")
APRIL_2013 = ("2013-04-01", "2013-05-01")


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per salesperson, May 2013 sales against April 2013 with true totals."""
    return period_over_period(Warehouse(spark, folder).order_fact, MAY_2013, APRIL_2013)


def month_over_month_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month figures as a row-by-row pairing of the two months produces them."""
    return period_over_period(Warehouse(spark, folder).order_fact, MAY_2013, APRIL_2013, pairwise=True)


# DuckDB: current orders joined to their distinct lines (line columns prefixed).
_ORDER_LINE_ROWS_SQL = """
WITH cur AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1
), lines AS (SELECT DISTINCT * FROM order_lines)
SELECT o.*, l.unit_price AS line_unit_price, l.stock_item_id AS line_stock_item_id,
       l.tax_rate AS line_tax_rate, l.picked_quantity AS line_picked_quantity,
       l.last_edited_when AS line_last_edited_when
FROM cur o JOIN lines l ON l.order_id = o.order_id
"""

# DuckDB: daily sales metrics for May 2016.
SALES_DAILY_SQL = f"""
WITH r AS ({_ORDER_LINE_ROWS_SQL})
SELECT order_date, salesperson_id, COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(line_unit_price) AS DECIMAL(28,2)) AS unit_price_sum,
       CAST(trunc(SUM(date_diff('day', order_date, expected_delivery_date)) / COUNT(*)) AS BIGINT) AS avg_delivery_days
FROM r WHERE order_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-31'
GROUP BY 1, 2
"""

# DuckDB: monthly sales metrics for 2016.
SALES_MONTHLY_SQL = f"""
WITH r AS ({_ORDER_LINE_ROWS_SQL})
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       salesperson_id, COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(line_unit_price) AS DECIMAL(28,2)) AS unit_price_sum,
       CAST(trunc(SUM(date_diff('day', order_date, expected_delivery_date)) / COUNT(*)) AS BIGINT) AS avg_delivery_days
FROM r WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
GROUP BY 1, 2, 3
"""

# DuckDB: the daily scorecard for May 2016.
SALES_SCORECARD_SQL = f"""
WITH r AS ({_ORDER_LINE_ROWS_SQL})
SELECT order_date, salesperson_id, COUNT(*) AS line_count, COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(line_unit_price) AS DECIMAL(28,2)) AS unit_price_sum,
       CAST(trunc(SUM(date_diff('day', order_date, expected_delivery_date)) / COUNT(*)) AS BIGINT) AS avg_delivery_days,
       COUNT(backorder_id) AS backorder_lines, COUNT(DISTINCT contact_id) AS distinct_contacts,
       COUNT(*) FILTER (WHERE last_edited_when > CAST(expected_delivery_date AS TIMESTAMP)) AS edited_after_delivery,
       COUNT(DISTINCT line_stock_item_id) AS distinct_items,
       CAST(CAST(SUM(line_tax_rate * 1000) AS BIGINT) AS DOUBLE) / (CAST(COUNT(line_tax_rate) AS DOUBLE) * 1000.0)
           AS avg_tax_rate,
       CAST(SUM(line_picked_quantity) AS BIGINT) AS picked_quantity,
       MAX(line_last_edited_when) AS latest_line_edit
FROM r WHERE order_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-31'
GROUP BY 1, 2
"""

# DuckDB: the stored daily sales table over every order date; empty (nothing loaded)
# when any day's unit prices are all null.
MATERIALIZE_DAILY_SALES_SQL = f"""
WITH r AS ({_ORDER_LINE_ROWS_SQL}),
s AS (
    SELECT order_date, salesperson_id, CAST(COUNT(*) AS INT) AS line_count,
           CAST(COUNT(DISTINCT order_id) AS INT) AS order_count,
           CAST(SUM(line_unit_price) AS DECIMAL(18,2)) AS unit_price_sum,
           CAST(trunc(SUM(date_diff('day', order_date, expected_delivery_date)) / COUNT(*)) AS DECIMAL(10,2))
               AS avg_delivery_days
    FROM r GROUP BY 1, 2
)
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM s WHERE unit_price_sum IS NULL OR order_date IS NULL
                                  OR salesperson_id IS NULL)
"""

_MONTH_SALES_SQL = """
SELECT salesperson_key,
       COUNT(*) FILTER (WHERE order_date >= DATE '2013-05-01' AND order_date < DATE '2013-06-01') AS n_cur,
       COUNT(*) FILTER (WHERE order_date >= DATE '2013-04-01' AND order_date < DATE '2013-05-01') AS n_prev,
       SUM(quantity * unit_price) FILTER (WHERE order_date >= DATE '2013-05-01' AND order_date < DATE '2013-06-01') AS s_cur,
       SUM(quantity * unit_price) FILTER (WHERE order_date >= DATE '2013-04-01' AND order_date < DATE '2013-05-01') AS s_prev
FROM order_fact WHERE order_date >= DATE '2013-04-01' AND order_date < DATE '2013-06-01'
GROUP BY 1
"""

# DuckDB: May 2013 against April 2013 per salesperson, true totals.
MONTH_OVER_MONTH_SQL = f"""
SELECT salesperson_key, CAST(coalesce(s_prev, 0) AS DECIMAL(38,2)) AS sales_last_month,
       CAST(coalesce(s_cur, 0) AS DECIMAL(38,2)) AS sales_this_month,
       CAST(coalesce(s_cur, 0) - coalesce(s_prev, 0) AS DECIMAL(38,2)) AS sales_delta,
       CAST(n_cur + n_prev AS BIGINT) AS data_points
FROM ({_MONTH_SALES_SQL})
"""

# DuckDB: the literal full self-join of the two months on salesperson.
MONTH_OVER_MONTH_PAIRWISE_SQL = """
WITH cur AS (SELECT salesperson_key, quantity * unit_price AS v FROM order_fact
             WHERE order_date >= DATE '2013-05-01' AND order_date < DATE '2013-06-01'),
     prev AS (SELECT salesperson_key, quantity * unit_price AS v FROM order_fact
              WHERE order_date >= DATE '2013-04-01' AND order_date < DATE '2013-05-01')
SELECT c.salesperson_key, CAST(SUM(p.v) AS DECIMAL(38,2)) AS sales_last_month,
       CAST(SUM(c.v) AS DECIMAL(38,2)) AS sales_this_month,
       CAST(SUM(c.v) - SUM(p.v) AS DECIMAL(38,2)) AS sales_delta, CAST(COUNT(*) AS BIGINT) AS data_points
FROM cur c JOIN prev p ON c.salesperson_key = p.salesperson_key
GROUP BY 1
"""
