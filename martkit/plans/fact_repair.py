"""Repair the order fact from the sales system, with a log of every correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.joins import look_up_by_day
from martkit.plans.fact_load import current_lines
from martkit.plans.orders import CURRENT_ORDERS_SQL, current_orders
from martkit.session import run_database
from martkit.sources.store import StoredTable, stage
from martkit.sources.tables import FACT_COLUMNS, Warehouse

#: What repeated rows have in common.
CONTENT = tuple(c for c in FACT_COLUMNS if c not in ("order_key", "lineage_key"))
LOG_COLUMNS = ("order_key", "correction", "before", "after")


def with_known_members(w: Warehouse, fact: DataFrame) -> DataFrame:
    """The fact with ``customer_key`` and ``city_key`` found for rows of the Unknown member (key 0) where possible.

    The customer is that of the row's current order, the city that of the row's customer, both as of the order date.
    Only the few rows of an Unknown member are looked up.
    """
    unknown = fact.where("customer_key = 0 OR city_key = 0").select("order_key", "order_id", "order_date", "customer_key", "city_key")
    orders = current_orders(w.order_headers.select("order_id", "customer_id", "last_edited_when")).select("order_id", "customer_id")
    rows = look_up_by_day(stage(unknown.join(orders, "order_id", "left")), "customer_id", "order_date", w.customer_versions, "customer_id",
                          {"found_customer": F.col("customer_key")}, "customer_key")
    rows = rows.withColumn("new_customer", F.when(F.col("customer_key") == 0, F.coalesce("found_customer", F.lit(0)))
                           .otherwise(F.col("customer_key")))
    cities = w.customer_versions.groupBy(F.col("customer_key").alias("new_customer")).agg(F.max("city_id").alias("city_id"))
    rows = look_up_by_day(rows.join(cities, "new_customer", "left"), "city_id", "order_date", w.city_versions, "city_id",
                          {"found_city": F.col("city_key")}, "city_key")
    new_city = F.when(F.col("city_key") == 0, F.coalesce("found_city", F.lit(0))).otherwise(F.col("city_key"))
    found = rows.select(F.col("order_key").alias("__key"), "new_customer", new_city.alias("new_city")).dropDuplicates(["__key"])
    joined = fact.join(found, fact["order_key"] == found["__key"], "left")
    return joined.select(*[F.coalesce({"customer_key": "new_customer", "city_key": "new_city"}[c], c).alias(c)
                           if c in ("customer_key", "city_key") else F.col(c) for c in FACT_COLUMNS],
                         F.col("customer_key").alias("old_customer_key"), F.col("city_key").alias("old_city_key"))


def line_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How many current lines each of ``orders`` has of each item and quantity.

    Only lines with a version in one of these orders are reduced to their latest versions, of which some are in other orders.
    """
    lines = lines.select("order_line_id", "order_id", "stock_item_id", "quantity", "last_edited_when")
    orders = orders.distinct()
    asked = lines.join(orders, "order_id", "left_semi").select(F.col("order_line_id").alias("__line")).distinct()
    versions = lines.join(asked, F.col("order_line_id").eqNullSafe(F.col("__line")), "left_semi")
    current = current_lines(versions).join(orders, "order_id", "left_semi")
    return current.groupBy("order_id", "stock_item_id", "quantity").agg(F.count(F.lit(1)).alias("lines"))


def with_repeats_marked(w: Warehouse, fact: DataFrame) -> DataFrame:
    """The fact with ``is_repeat`` for rows that a load repeated.

    Rows equal in all but their key and load batch are as many as the order has current lines of that item and quantity,
    at least one; the smallest keys stay. Equal rows share an order, so rows meet by order and are shuffled once.
    """
    items = w.stock_item_versions.groupBy("stock_item_key").agg(F.max("stock_item_id").alias("stock_item_id"))
    rows = fact.repartition("order_id").withColumn("place", F.row_number().over(Window.partitionBy(*CONTENT).orderBy("order_key")))
    again = stage(rows.where("place > 1").select("order_key", "order_id", "stock_item_key", "quantity", "place"))
    counts = line_counts(w.order_lines, again.select("order_id"))
    again = again.join(items, "stock_item_key", "left").join(counts, ["order_id", "stock_item_id", "quantity"], "left")
    repeats = again.where(F.col("place") > F.coalesce("lines", F.lit(1))).select(F.col("order_key").alias("__key")).distinct()
    return fact.join(repeats, fact["order_key"] == repeats["__key"], "left").withColumn("is_repeat", F.col("__key").isNotNull()).drop("__key")


def repair(w: Warehouse, fact: DataFrame, repaired: StoredTable, log: StoredTable) -> DataFrame:
    """Store the repaired fact, and each replaced key and removed row in the log; returns the repaired fact.

    The log is written first: a run that stops between the two is repeated whole, and repairing a repaired fact changes nothing.
    """
    rows = stage(with_repeats_marked(w, stage(with_known_members(w, fact))))
    corrections = []
    for column in ("customer_key", "city_key"):
        old = F.col(f"old_{column}")
        corrections.append(rows.where(old != F.col(column)).select("order_key", F.lit(column), old, column))
    corrections.append(rows.where("is_repeat").select("order_key", F.lit("removed"), F.lit(None).cast("long"), F.lit(None).cast("long")))
    log.append(corrections[0].union(corrections[1]).union(corrections[2]).toDF(*LOG_COLUMNS))
    return repaired.commit(rows.where("NOT is_repeat").select(*FACT_COLUMNS))


def repair_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact with real keys for Unknown customers and cities where the sales system has them, and without repeated lines."""
    w, database = Warehouse(spark, folder), run_database(spark, "fact_repair")
    return repair(w, w.order_fact, StoredTable(spark, f"{database}.order_fact", key=("order_key",)),
                  StoredTable(spark, f"{database}.corrections"))


_VALID = "v.valid_from <= order_date AND order_date < v.valid_to"

# DuckDB: the repaired fact.
REPAIR_ORDER_FACT_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
n AS (SELECT order_id, stock_item_id, quantity, count(*) AS lines FROM l GROUP BY ALL),
c AS (SELECT f.* REPLACE (CASE WHEN customer_key = 0 THEN coalesce((SELECT max(v.customer_key) FROM customer_versions v
                 WHERE v.customer_id = (SELECT any_value(o.customer_id) FROM o WHERE o.order_id = f.order_id) AND {_VALID}), 0)
                 ELSE customer_key END AS customer_key) FROM order_fact f),
t AS (SELECT c.* REPLACE (CASE WHEN city_key = 0 THEN coalesce((SELECT max(v.city_key) FROM city_versions v
                 WHERE v.city_id = (SELECT max(k.city_id) FROM customer_versions k WHERE k.customer_key = c.customer_key) AND {_VALID}), 0)
                 ELSE city_key END AS city_key) FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(CONTENT)} ORDER BY order_key) AS place FROM t),
i AS (SELECT stock_item_key, max(stock_item_id) AS stock_item_id FROM stock_item_versions GROUP BY 1)
SELECT r.* EXCLUDE (place) FROM r LEFT JOIN i USING (stock_item_key)
LEFT JOIN n ON n.order_id = r.order_id AND n.stock_item_id = i.stock_item_id AND n.quantity = r.quantity
WHERE place <= greatest(coalesce(lines, 1), 1)
"""
