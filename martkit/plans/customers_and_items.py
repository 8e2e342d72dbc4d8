"""How many customers are active, which items they buy together, and how much of each item they will order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.plans.fact_load import current_lines
from martkit.plans.orders import CURRENT_ORDERS_SQL, current_orders
from martkit.sources.tables import Warehouse

#: Days of the windows in which active customers are counted.
ACTIVE_DAYS = (1, 7, 28, 364)


def active(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per day: distinct customers who ordered in the windows that end with it, and those who ordered for the first time.

    A customer is active from an order day until the window has passed or the next order day takes over. Each such
    stretch adds one customer at its start and takes one away at its end, so no window is counted on its own: running sums over
    the few rows that days make give all of them.
    """
    days = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date").distinct()
    own = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.withColumns({"following": F.lead("order_date").over(own), "is_new": F.lag("order_date").over(own).isNull()})
    names, none = [f"active_{n}_day{'s' * (n > 1)}" for n in ACTIVE_DAYS], F.lit(0)
    steps = [F.struct(F.col("order_date").alias("day"), *[F.lit(1).alias(c) for c in names],
                      F.col("is_new").cast("int").alias("new_customers"))]
    for n, name in zip(ACTIVE_DAYS, names):
        end = F.least(F.date_add("order_date", n), "following")
        steps.append(F.struct(end.alias("day"), *[(F.lit(-1) if c == name else none).alias(c) for c in names], none.alias("new_customers")))
    changes = days.select(F.explode(F.array(*steps)).alias("step")).select("step.*")
    changes = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in (*names, "new_customers")])
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    until = Window.orderBy("day")  # one row per day
    listed = calendar.select(F.col("calendar_date").alias("day"), F.lit(True).alias("listed")).distinct()
    found = changes.join(listed, "day", "full").withColumns({c: F.sum(F.coalesce(c, none)).over(until).cast("long") for c in names})
    return found.where(F.col("listed") & F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select(
        F.col("day").alias("calendar_date"), *names, F.coalesce("new_customers", none).cast("long").alias("new_customers"))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who ordered in the last day, week, four weeks and year, and new ones, for every day of current orders."""
    w = Warehouse(spark, folder)
    return active(current_orders(w.order_headers), w.calendar_days)


def bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of items that share an order, with the orders of both and of each, and their lift.

    An order's lines are brought together once; the pairs are then made within the order, without another shuffle.
    """
    orders = lines.agg(F.count_distinct("order_id")).first()[0]
    baskets = lines.where("order_id IS NOT NULL AND stock_item_id IS NOT NULL").select("order_id", "stock_item_id")
    baskets = baskets.repartition("order_id").distinct()
    each = baskets.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = baskets.withColumnRenamed("stock_item_id", "item_a"), baskets.withColumnRenamed("stock_item_id", "item_b")
    pairs = a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("stock_item_id").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(orders) / expected
    return pairs.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Stock items that current order lines have in the same order, and how much more often than chance."""
    return bought_together(current_lines(Warehouse(spark, folder).order_lines))


def forecast(quantities: DataFrame, horizon: int = 28, periods: int = 13) -> DataFrame:
    """Each item's quantity in the last ``horizon`` days, a forecast of it from the days before, and one for the days to come.

    A forecast is the mean of up to ``periods`` earlier periods, since the item's first day; one period alone is mostly
    noise. ``quantities`` has item, order_date and quantity.
    """
    last = quantities.agg(F.max("order_date")).first()[0]
    age = F.datediff(F.lit(last).cast("date"), "order_date")  # 0 on the last day
    period = F.floor(age / horizon)

    def mean(since: int):
        own = (period >= since) & (period < since + periods)
        seen = F.least(F.max(F.when(period >= since, period)) - since + 1, F.lit(periods))
        return F.greatest(F.coalesce(F.sum(F.when(own, F.col("quantity"))), F.lit(0)) / seen, F.lit(0)).cast("double")

    actual = F.coalesce(F.sum(F.when(period == 0, F.col("quantity"))), F.lit(0)).cast("long")
    found = quantities.where("order_date IS NOT NULL").groupBy("stock_item_id").agg(
        F.max(period).alias("oldest"), actual.alias("actual_quantity"), mean(1).alias("backtest_quantity"), mean(0).alias("forecast_quantity"))
    return found.where("oldest >= 1").drop("oldest")


def forecast_item_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Four weeks' demand for each stock item, with a test on the last four weeks known."""
    w = Warehouse(spark, folder)
    items = w.stock_item_versions.groupBy("stock_item_key").agg(F.max("stock_item_id").alias("stock_item_id"))
    return forecast(w.order_fact.select("stock_item_key", "order_date", "quantity").join(items, "stock_item_key"))


# DuckDB: distinct customers counted in each window on its own.
ACTIVE_CUSTOMERS_SQL = f"""
WITH o AS (SELECT DISTINCT customer_id, order_date FROM ({CURRENT_ORDERS_SQL})),
f AS (SELECT customer_id, min(order_date) AS first_day FROM o GROUP BY customer_id),
d AS (SELECT DISTINCT calendar_date FROM calendar_days
      WHERE calendar_date BETWEEN (SELECT min(order_date) FROM o) AND (SELECT max(order_date) FROM o))
SELECT calendar_date, {', '.join(f"count(DISTINCT customer_id) FILTER (WHERE order_date > calendar_date - {n})" for n in ACTIVE_DAYS)},
       (SELECT count(*) FROM f WHERE first_day = calendar_date AND customer_id IS NOT NULL)
FROM d LEFT JOIN o ON order_date BETWEEN calendar_date - 363 AND calendar_date
GROUP BY calendar_date
"""

# DuckDB: pairs of items in one order.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
b AS (SELECT DISTINCT order_id, stock_item_id AS i FROM l WHERE order_id IS NOT NULL AND stock_item_id IS NOT NULL),
n AS (SELECT i, count(*) AS orders FROM b GROUP BY i),
p AS (SELECT a.i AS item_a, c.i AS item_b, count(*) AS together FROM b a JOIN b c ON a.order_id = c.order_id AND a.i < c.i GROUP BY ALL)
SELECT item_a, item_b, together, x.orders, y.orders,
       CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM l) / (CAST(x.orders AS DOUBLE) * y.orders)
FROM p JOIN n x ON x.i = item_a JOIN n y ON y.i = item_b
"""
