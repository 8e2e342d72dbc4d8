"""Load validation of the order fact: daily control totals and their drift, and row rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.sources.tables import Warehouse


def validate_day_totals(spark: SparkSession, folder: str, day: str | dt.date = "2016-05-07") -> DataFrame:
    """Six control totals for one order date, the date bound as a typed query parameter."""
    return spark.sql(
        """
        SELECT COUNT(*) AS row_count,
               CAST(SUM(CASE WHEN picked_date IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS picked_rows,
               COUNT(DISTINCT salesperson_key) AS distinct_salespeople,
               CAST(SUM(quantity) AS BIGINT) AS quantity_total,
               CAST(SUM(total_excluding_tax) AS DECIMAL(28,2)) AS total_excluding_tax,
               CAST(SUM(CASE WHEN picked_date IS NULL OR picked_date <> order_date THEN 1 ELSE 0 END) AS BIGINT)
                   AS rows_not_picked_same_day
        FROM {fact} WHERE order_date = :day
        """,
        args={"day": dt.date.fromisoformat(str(day))},
        fact=Warehouse(spark, folder).order_fact,
    )


def validate_day_drift(spark: SparkSession, folder: str, day: str = "2016-05-07",
                       baseline: str = "2016-04-30") -> DataFrame:
    """One row: each control total's difference and percent difference against a baseline day."""
    fact = Warehouse(spark, folder).order_fact
    return quality.validate_drift(fact, F.lit(day).cast("date"), F.lit(baseline).cast("date"))


def daily_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The six control totals for every order date in one grouped pass."""
    return quality.daily_control_totals(Warehouse(spark, folder).order_fact)


def daily_drift_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Every order date's control-total drift against the same weekday a week earlier."""
    return quality.daily_drift(Warehouse(spark, folder).order_fact, 7)


def check_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows picked before they were ordered; rows not yet picked pass."""
    fact = Warehouse(spark, folder).order_fact
    return quality.check_condition(fact, F.col("picked_date") >= F.col("order_date"))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order line ids held by more than one row of the line extract."""
    lines = Warehouse(spark, folder).order_lines
    return quality.check_primary_key(lines, ["order_line_id"])


_TOTALS = """
    COUNT(*) AS row_count,
    CAST(SUM(CASE WHEN picked_date IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS picked_rows,
    COUNT(DISTINCT salesperson_key) AS distinct_salespeople,
    CAST(SUM(quantity) AS BIGINT) AS quantity_total,
    CAST(SUM(total_excluding_tax) AS DECIMAL(28,2)) AS total_excluding_tax,
    CAST(SUM(CASE WHEN picked_date IS NULL OR picked_date <> order_date THEN 1 ELSE 0 END) AS BIGINT)
        AS rows_not_picked_same_day
"""

# DuckDB: control totals of 2016-05-07.
VALIDATE_DAY_TOTALS_SQL = f"SELECT {_TOTALS} FROM order_fact WHERE order_date = DATE '2016-05-07'"

# DuckDB: control totals of every order date.
DAILY_CONTROL_TOTALS_SQL = f"SELECT order_date, {_TOTALS} FROM order_fact GROUP BY order_date"

_METRICS = ("row_count", "picked_rows", "distinct_salespeople", "quantity_total", "total_excluding_tax",
            "rows_not_picked_same_day")


def _drift_select(cur: str, base: str) -> str:
    """DuckDB select list of deltas and percent deltas (both sides rounded half away first)."""
    parts = []
    for m in _METRICS:
        dtype = "DECIMAL(29,2)" if m == "total_excluding_tax" else "BIGINT"
        d = f"CAST(round(CAST({cur}.{m} - {base}.{m} AS DECIMAL(38,6)), 0) AS HUGEINT)"
        b = f"CAST(round(CAST({base}.{m} AS DECIMAL(38,6)), 0) AS HUGEINT)"
        pct = (f"CASE WHEN {b} <> 0 THEN CAST(sign(100 * {d}) * sign({b}) * "
               f"((2 * abs(100 * {d}) * 1000000 + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0)) / 1000000 END")
        parts.append(f"CAST({cur}.{m} - {base}.{m} AS {dtype}) AS {m}_delta")
        parts.append(f"CAST({pct} AS DECIMAL(38,6)) AS {m}_percent_delta")
    return ",\n       ".join(parts)


# DuckDB: drift of 2016-05-07 against 2016-04-30.
VALIDATE_DAY_DRIFT_SQL = f"""
WITH c AS ({VALIDATE_DAY_TOTALS_SQL}),
     b AS (SELECT {_TOTALS} FROM order_fact WHERE order_date = DATE '2016-04-30')
SELECT {_drift_select('c', 'b')} FROM c, b
"""

# DuckDB: every order date against the same weekday one week earlier.
DAILY_DRIFT_WEEK_OVER_WEEK_SQL = f"""
WITH d AS ({DAILY_CONTROL_TOTALS_SQL}),
     b AS (SELECT d.order_date, coalesce(p.row_count, 0) AS row_count, p.picked_rows,
                  coalesce(p.distinct_salespeople, 0) AS distinct_salespeople, p.quantity_total,
                  p.total_excluding_tax, p.rows_not_picked_same_day
           FROM d LEFT JOIN d p ON p.order_date = d.order_date - 7)
SELECT c.order_date, {_drift_select('c', 'b')}
FROM d c JOIN b ON b.order_date = c.order_date
"""

# DuckDB: fact rows picked before their order date.
CHECK_CONDITION_SQL = "SELECT * FROM order_fact WHERE NOT coalesce(picked_date >= order_date, true)"

# DuckDB: repeated order line ids.
CHECK_PRIMARY_KEY_SQL = """
SELECT order_line_id, COUNT(*) AS batch_rows, CAST(0 AS BIGINT) AS existing_rows
FROM order_lines GROUP BY order_line_id HAVING COUNT(*) > 1
"""

# Columns that identify an order line's content in the fact: everything but the load's
# own surrogate key and batch.
LINE_CONTENT = ("city_key", "customer_key", "stock_item_key", "order_date", "picked_date", "salesperson_key",
                "picker_key", "order_id", "backorder_id", "description", "package", "quantity", "unit_price",
                "tax_rate", "total_excluding_tax", "tax_amount", "total_including_tax")


def reloaded_lines(fact: DataFrame, content=LINE_CONTENT) -> DataFrame:
    """Fact rows that repeat an earlier-loaded line under a newer order key.

    Rows with the same content (nulls equal) form a group; the smallest order key
    is the original and every other row is a repeat. The groups are found by an
    aggregate (one row per repeated content, partially aggregated per task, which
    also picks the original's batch) joined back on the content, so no group is
    gathered into one task.
    """
    keyed = fact.withColumn("__line", F.struct(*content))
    firsts = (keyed.groupBy("__line")
              .agg(F.min("order_key").alias("original_order_key"),
                   F.min_by("lineage_key", "order_key").alias("original_lineage_key"),
                   F.count(F.lit(1)).alias("__copies"))
              .where(F.col("__copies") > 1).drop("__copies"))
    repeats = keyed.join(firsts, "__line").where(F.col("order_key") != F.col("original_order_key"))
    return repeats.select(
        "order_key", "original_order_key", "order_id", "stock_item_key", "order_date", "lineage_key",
        "original_lineage_key")


def reloaded_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines repeated by a re-run load, with the order key and batch they repeat."""
    return reloaded_lines(Warehouse(spark, folder).order_fact)


# DuckDB: fact rows whose content repeats a row with a smaller order key.
RELOADED_FACT_LINES_SQL = f"""
WITH k AS (
    SELECT *, min(order_key) OVER (PARTITION BY {', '.join(LINE_CONTENT)}) AS original_order_key
    FROM order_fact
)
SELECT k.order_key, k.original_order_key, k.order_id, k.stock_item_key, k.order_date, k.lineage_key,
       o.lineage_key AS original_lineage_key
FROM k JOIN order_fact o ON o.order_key = k.original_order_key
WHERE k.order_key <> k.original_order_key
"""


def orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct order lines whose order id has no header row at all."""
    # few lines are left to compare with each other
    return lines.join(headers.select("order_id"), "order_id", "left_anti").select(*lines.columns).dropDuplicates()


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that arrived without their order header."""
    w = Warehouse(spark, folder)
    return orphan_lines(w.order_lines, w.order_headers)


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders that have no order line."""
    from martkit.plans.orders import current_orders

    w = Warehouse(spark, folder)
    bare = w.order_headers.join(w.order_lines.select("order_id"), "order_id", "left_anti").select(*w.order_headers.columns)
    return current_orders(bare)  # all versions of an order are bare or none is


# DuckDB: distinct lines without a header.
ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
"""

# DuckDB: current orders without lines.
ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1
"""


def late_lines(fact: DataFrame) -> DataFrame:
    """Fact rows loaded in a later batch than the one that loaded most of their order week.

    A week's expected batch is the lineage key holding most of its rows (the smaller
    key on a tie). The per-week batch counts are one row per (week, batch), so the
    expected-batch table stays small and joins back by week.
    """
    week = F.date_trunc("week", F.col("order_date")).cast("date")
    keyed = fact.withColumn("week_start", week)
    counts = keyed.groupBy("week_start", "lineage_key").agg(F.count(F.lit(1)).alias("__rows"))
    ranked = counts.withColumn("__rank", F.row_number().over(
        Window.partitionBy("week_start").orderBy(F.col("__rows").desc(), F.col("lineage_key"))))
    expected = ranked.where("__rank = 1").select("week_start", F.col("lineage_key").alias("expected_lineage_key"))
    # one row per week, so its size is bounded by the calendar and the fact needs no shuffle by week
    return (keyed.join(F.broadcast(expected), "week_start").where(F.col("lineage_key") > F.col("expected_lineage_key"))
            .select("order_key", "order_date", "week_start", "lineage_key", "expected_lineage_key"))


def late_loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines that arrived in a later load batch than their order week's."""
    return late_lines(Warehouse(spark, folder).order_fact)


def unknown_members(fact: DataFrame) -> DataFrame:
    """Per load batch: rows, and rows whose customer or city is the Unknown member (key 0)."""
    return fact.groupBy("lineage_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("customer_key") == 0).alias("unknown_customer_rows"),
        F.count_if(F.col("city_key") == 0).alias("unknown_city_rows"),
    )


def unknown_member_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows pointing at the Unknown customer or city, per load batch."""
    return unknown_members(Warehouse(spark, folder).order_fact)


# DuckDB: rows loaded after their week's main batch.
LATE_LOADED_LINES_SQL = """
WITH k AS (SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS week_start FROM order_fact),
     c AS (SELECT week_start, lineage_key, COUNT(*) AS n FROM k GROUP BY 1, 2),
     e AS (SELECT week_start, lineage_key AS expected_lineage_key FROM c
           QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY n DESC, lineage_key) = 1)
SELECT k.order_key, k.order_date, k.week_start, k.lineage_key, e.expected_lineage_key
FROM k JOIN e USING (week_start) WHERE k.lineage_key > e.expected_lineage_key
"""

# DuckDB: Unknown-member rows per load batch.
UNKNOWN_MEMBER_ROWS_SQL = """
SELECT lineage_key, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE customer_key = 0) AS unknown_customer_rows,
       COUNT(*) FILTER (WHERE city_key = 0) AS unknown_city_rows
FROM order_fact GROUP BY lineage_key
"""
