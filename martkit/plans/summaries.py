"""Monthly and weekly order metrics: computed live, stored, backfilled and verified.

The monthly metric set is split into additive partials (counts and exact sums) and
finishing expressions (rounded and truncated averages). Reports, the stored summary,
the backfill, the verification and the streaming refresh all share it, so a stored
month and a fresh one are computed by the same code.

The fact is joined to the calendar on the order date. The calendar is a date
dimension (one row per day), so Catalyst's size estimate keeps it under the
broadcast threshold and the join runs map-side; the distinct customer count is
partially aggregated per (month, customer) before its shuffle, so the hot cash
customer costs one row per map task, not a third of the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructType

from martkit.functions import date_lit, days_between, distinct_estimate, rounded_mean, text_length, trunc_div
from martkit.operators.changes import add_columns, update_from
from martkit.operators.quality import store_or_keep, write_checked
from martkit.session import run_database
from martkit.sources.store import BatchTable, StoredTable
from martkit.sources.tables import Warehouse

# The key of the monthly summary.
MONTH_KEY = ("calendar_year", "calendar_month_number")

# Declared types of the stored monthly summary.
MONTHLY_SUMMARY_SCHEMA = (
    "calendar_year INT, calendar_month_number INT, row_count INT, distinct_customers INT, "
    "avg_days_to_pick DECIMAL(18,2), total_quantity INT, avg_unit_price DECIMAL(18,2), "
    "avg_description_length INT"
)
# Nullable columns the backfill adds to the stored months.
BACKFILL_COLUMNS = {"distinct_pickers": IntegerType(), "distinct_items": IntegerType()}

# Declared types of the stored weekly recap.
WEEKLY_RECAP_SCHEMA = (
    "report_date DATE, row_count INT, distinct_cities INT, total_quantity INT, "
    "backordered_rows INT, avg_days_to_pick DECIMAL(18,2)"
)


def fact_with_calendar(fact: DataFrame, calendar: DataFrame, lo: str | None = None,
                       hi: str | None = None, calendar_columns=MONTH_KEY) -> DataFrame:
    """Fact rows joined to their calendar day, optionally in ``[lo, hi)`` on order date.

    The range is applied to the fact's own column so it reaches the Parquet scan
    as a pushed filter, and to the calendar so both sides shrink.
    """
    if lo is not None:
        fact = fact.where(F.col("order_date") >= date_lit(lo))
        calendar = calendar.where(F.col("calendar_date") >= date_lit(lo))
    if hi is not None:
        fact = fact.where(F.col("order_date") < date_lit(hi))
        calendar = calendar.where(F.col("calendar_date") < date_lit(hi))
    cal = calendar.select("calendar_date", *calendar_columns)
    return fact.join(cal, fact["order_date"] == cal["calendar_date"])


def monthly_partial_columns() -> list[Column]:
    """Additive partial aggregates behind the monthly metrics (all but the distinct count)."""
    pick_days = days_between(F.col("order_date"), F.col("picked_date"))
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(pick_days).cast("long").alias("pick_days_sum"),
        F.count(pick_days).alias("picked_rows"),
        F.sum("quantity").cast("long").alias("quantity_sum"),
        F.sum("unit_price").cast(DecimalType(38, 2)).alias("unit_price_sum"),
        F.count("unit_price").alias("unit_price_rows"),
        F.sum(text_length(F.col("description"))).cast("long").alias("description_length_sum"),
    ]


def finish_monthly(partials: DataFrame, keys=MONTH_KEY, extra=()) -> DataFrame:
    """Turn partials plus ``distinct_customers`` into the six monthly metrics; ``extra`` columns are kept as they are."""
    return partials.select(
        *keys,
        F.col("rows").cast("long").alias("row_count"),
        F.col("distinct_customers").cast("long").alias("distinct_customers"),
        rounded_mean(F.col("pick_days_sum"), F.col("picked_rows"), 2).cast(DecimalType(18, 2))
        .alias("avg_days_to_pick"),
        F.col("quantity_sum").cast("long").alias("total_quantity"),
        rounded_mean(F.col("unit_price_sum"), F.col("unit_price_rows"), 2, total_scale=2)
        .cast(DecimalType(18, 2)).alias("avg_unit_price"),
        trunc_div(F.col("description_length_sum"), F.col("rows")).alias("avg_description_length"),
        *extra,
    )


def monthly_metrics(joined: DataFrame, approx_lg_k: int | None = None) -> DataFrame:
    """Monthly metrics over fact rows that already carry their calendar year and month.

    With ``approx_lg_k`` the distinct customer count is an HLL sketch estimate of
    that precision, which needs no shuffle of distinct values.
    """
    distinct = (distinct_estimate("customer_key", approx_lg_k) if approx_lg_k
                else F.count_distinct("customer_key"))
    partials = joined.groupBy(*MONTH_KEY).agg(*monthly_partial_columns(),
                                              distinct.alias("distinct_customers"))
    return finish_monthly(partials)


def monthly_order_metrics(spark: SparkSession, folder: str, lo: str = "2015-05-01",
                          hi: str = "2016-06-01") -> DataFrame:
    """Monthly order metrics over the fact's thirteen months ``[lo, hi)``, by year and month."""
    w = Warehouse(spark, folder)
    return monthly_metrics(fact_with_calendar(w.order_fact, w.calendar_days, lo, hi))


def daily_sketches(joined: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per order date: the additive monthly partials and a mergeable sketch of its customers.

    Days are the refresh unit: a new load only adds or replaces its own days, and
    months are rolled up from days without touching the fact again.
    """
    return joined.groupBy("order_date", *MONTH_KEY).agg(
        *monthly_partial_columns(), F.hll_sketch_agg("customer_key", lg_k).alias("customer_sketch"))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Monthly metrics rolled up from daily partials; customer sketches are merged, not re-counted."""
    partial_names = [c for c in daily.columns if c not in ("order_date", *MONTH_KEY, "customer_sketch")]
    monthly = daily.groupBy(*MONTH_KEY).agg(
        *[F.sum(c).alias(c) for c in partial_names],
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("distinct_customers"),
    )
    return finish_monthly(monthly)


def monthly_order_metrics_approx(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Monthly order metrics for every month, with an estimated distinct customer count.

    Computed as a roll-up of per-day partials and customer sketches, the same path a
    stored set of daily sketches is refreshed and read through.
    """
    w = Warehouse(spark, folder)
    return monthly_from_daily(daily_sketches(fact_with_calendar(w.order_fact, w.calendar_days), lg_k))


def monthly_summary_table(spark: SparkSession, name: str) -> StoredTable:
    """The keyed monthly summary table (year, month) with its declared types."""
    return StoredTable(spark, name, MONTHLY_SUMMARY_SCHEMA, key=MONTH_KEY)


def daily_customers(joined: DataFrame) -> DataFrame:
    """Per order date and range of 32,768 customer keys: the additive monthly partials, and a bitmap of the customers.

    Bitmaps merge without loss, so months are rolled up from days with exact numbers of distinct customers.
    """
    return joined.groupBy("order_date", *MONTH_KEY, F.bitmap_bucket_number("customer_key").alias("customer_range")).agg(
        *monthly_partial_columns(), F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers"))


def monthly_from_customers(days: DataFrame) -> DataFrame:
    """Monthly metrics from ``daily_customers``; months without rows are left out."""
    sums = [F.sum(c).alias(c) for c in days.columns if c not in ("order_date", *MONTH_KEY, "customer_range", "customers")]
    ranges = days.groupBy(*MONTH_KEY, "customer_range").agg(
        *sums, F.bitmap_count(F.bitmap_or_agg("customers")).alias("distinct_customers"))
    monthly = ranges.groupBy(*MONTH_KEY).agg(*sums, F.sum("distinct_customers").alias("distinct_customers"))
    return finish_monthly(monthly.where("rows > 0"))


def last_of_each_day(days: BatchTable) -> DataFrame:
    """The rows that the latest batch has for each order date."""
    latest = F.max(days.NUMBER).over(Window.partitionBy("order_date"))
    return days.read().withColumn("__latest", latest).where(F.col(days.NUMBER) == F.col("__latest")).drop("__latest", days.NUMBER)


def changed_days(fact: DataFrame, calendar: DataFrame, days: BatchTable) -> list[dt.date]:
    """Order dates whose number of rows or quantity differs from what ``days`` holds; at most one per calendar day."""
    both = fact_with_calendar(fact, calendar).groupBy("order_date").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    if days.exists():
        both = both.unionByName(last_of_each_day(days).select("order_date", (-F.col("rows")).alias("n"), (-F.col("quantity_sum")).alias("q")))
    changed = both.groupBy("order_date").agg(F.sum("n").alias("n"), F.sum("q").alias("q"))
    return [r[0] for r in changed.where("coalesce(n, 0) <> 0 OR coalesce(q, 0) <> 0").select("order_date").orderBy("order_date").collect()]


def store_monthly_metrics(spark: SparkSession, fact: DataFrame, calendar: DataFrame, name: str) -> DataFrame:
    """Bring the stored monthly metrics up to date with the fact; returns the stored months.

    Only days that changed are read from the fact. Their partial results are added to the table ``<name>_days``, from
    which the months of those days are rolled up; other months stay as stored, as do columns that only a backfill fills.
    The new months are checked for repeated keys, nulls and values that do not fit ``INT`` before they are published.
    """
    table, days = monthly_summary_table(spark, name).create(), BatchTable(spark, f"{name}_days")
    due = changed_days(fact, calendar, days)
    stored = table.read()
    if not due:
        return stored
    dates = spark.createDataFrame([(d,) for d in due], "calendar_date DATE")
    dates = calendar.select("calendar_date", *MONTH_KEY).join(dates, "calendar_date", "left_semi")
    joined = fact_with_calendar(fact, dates, str(due[0]), str(due[-1] + dt.timedelta(days=1)))
    partials = daily_customers(joined).drop(*MONTH_KEY)
    days.add(dates.withColumnRenamed("calendar_date", "order_date").join(partials, "order_date", "left"))

    months = dates.select(*MONTH_KEY).distinct()
    touched = last_of_each_day(days).join(months, list(MONTH_KEY), "left_semi")
    fresh = monthly_from_customers(touched).unionByName(stored.join(months, list(MONTH_KEY), "left_anti"), allowMissingColumns=True)
    return write_checked(StoredTable(spark, name, stored.schema, key=MONTH_KEY), fresh, not_null=table.schema.fieldNames())


def materialize_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the all-history monthly metrics in a keyed summary table and read it back.

    A batch that breaks a rule is not written; the table is then read as it was.
    """
    w = Warehouse(spark, folder)
    name = f"{run_database(spark, 'summaries')}.monthly_summary"
    return store_or_keep(monthly_summary_table(spark, name),
                         lambda: store_monthly_metrics(spark, w.order_fact, w.calendar_days, name))


def backfill_monthly(table: StoredTable, fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add distinct picker and item counts to the stored months, leaving the rest as stored.

    The new columns are added as nullable; the counts are computed per month over
    all fact rows and attached by a left join on the month key, so a stored month
    without fact rows keeps nulls and no month is added. The result is a new version.
    """
    stored = add_columns(table.read(), BACKFILL_COLUMNS)
    extra = fact_with_calendar(fact, calendar).groupBy(*MONTH_KEY).agg(
        F.count_distinct("picker_key").cast("int").alias("distinct_pickers"),
        F.count_distinct("stock_item_key").cast("int").alias("distinct_items"),
    )
    updated = update_from(stored, extra, list(MONTH_KEY), list(BACKFILL_COLUMNS), check_keys=False)
    schema = StructType(list(table.schema.fields)) if table.schema is not None else stored.schema
    for name, dtype in BACKFILL_COLUMNS.items():
        if name not in schema.fieldNames():
            schema = schema.add(name, dtype, True)
    widened = StoredTable(table.spark, table.name, schema, key=table.key)
    return write_checked(widened, updated, not_null=[c for c in schema.fieldNames()
                                                      if c not in BACKFILL_COLUMNS])


def backfill_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly metrics, then backfill distinct pickers and items into them."""
    w = Warehouse(spark, folder)
    name = f"{run_database(spark, 'summaries')}.monthly_summary"
    store_monthly_metrics(spark, w.order_fact, w.calendar_days, name)
    return backfill_monthly(monthly_summary_table(spark, name), w.order_fact, w.calendar_days)


def compare_metrics(stored: DataFrame, fresh: DataFrame, keys=MONTH_KEY) -> DataFrame:
    """Months missing on either side, or present in both with differing metrics.

    Metrics are compared null-safely; ``differing`` lists the differing metric
    names alphabetically and is empty for the two missing statuses.
    """
    metrics = sorted(c for c in stored.columns if c not in keys and c in fresh.columns)
    s = stored.select(*keys, *metrics, F.lit(True).alias("__in_store"))
    f = fresh.select(*keys, *[F.col(m).alias(f"__fresh_{m}") for m in metrics],
                     F.lit(True).alias("__in_fact"))
    j = s.join(f, list(keys), "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(m).cast("string").eqNullSafe(F.col(f"__fresh_{m}").cast("string")),
                         F.lit(m)) for m in metrics]),
        lambda x: x.isNotNull(),
    )
    status = (F.when(F.col("__in_fact").isNull(), F.lit("missing_in_fact"))
              .when(F.col("__in_store").isNull(), F.lit("missing_in_store"))
              .when(F.size(diffs) > 0, F.lit("differs")))
    out = j.select(*keys, status.alias("status"),
                   F.when(F.col("__in_store") & F.col("__in_fact"), diffs)
                   .otherwise(F.array().cast("array<string>")).alias("differing"))
    return out.where(F.col("status").isNotNull())


def verify_monthly(table: StoredTable, fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare the stored monthly metrics (and backfilled columns) with a fresh computation."""
    stored = table.read()
    joined = fact_with_calendar(fact, calendar)
    aggs = [*monthly_partial_columns(), F.count_distinct("customer_key").alias("distinct_customers")]
    backfilled = [c for c in BACKFILL_COLUMNS if c in stored.columns]
    if backfilled:
        aggs += [F.count_distinct("picker_key").alias("distinct_pickers"),
                 F.count_distinct("stock_item_key").alias("distinct_items")]
    fresh = finish_monthly(joined.groupBy(*MONTH_KEY).agg(*aggs), extra=backfilled)
    fresh = fresh.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in fresh.columns
                           if c in stored.columns])
    return compare_metrics(stored, fresh)


def verify_cached_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store and backfill the monthly metrics, then list every month that disagrees with the fact."""
    w = Warehouse(spark, folder)
    name = f"{run_database(spark, 'summaries')}.monthly_summary"
    store_monthly_metrics(spark, w.order_fact, w.calendar_days, name)
    backfill_monthly(monthly_summary_table(spark, name), w.order_fact, w.calendar_days)
    return verify_monthly(monthly_summary_table(spark, name), w.order_fact, w.calendar_days)


def weekly_recap_frame(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar year, month and ISO week: the recap row keyed by its latest order date.

    Weeks are grouped inside their month, so a week spanning two months gives two
    rows; the grouping columns are dropped from the output.
    """
    joined = fact_with_calendar(fact, calendar,
                                calendar_columns=(*MONTH_KEY, "iso_week_number"))
    pick_days = days_between(F.col("order_date"), F.col("picked_date"))
    grouped = joined.groupBy(*MONTH_KEY, "iso_week_number").agg(
        F.max("order_date").alias("report_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("city_key").alias("distinct_cities"),
        F.sum("quantity").alias("total_quantity"),
        F.count("backorder_id").alias("backordered_rows"),
        F.sum(pick_days).alias("pick_days_sum"),
        F.count(pick_days).alias("picked_rows"),
    )
    return grouped.select(
        "report_date", "row_count", "distinct_cities", "total_quantity", "backordered_rows",
        rounded_mean(F.col("pick_days_sum"), F.col("picked_rows"), 2).cast(DecimalType(18, 2))
        .alias("avg_days_to_pick"),
    )


def weekly_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Store the weekly recap keyed by report date (repeated keys and nulls rejected)."""
    w = Warehouse(spark, folder)
    table = StoredTable(spark, f"{run_database(spark, 'weekly_recap')}.weekly_recap", WEEKLY_RECAP_SCHEMA,
                        key=("report_date",)).create()
    return store_or_keep(table, lambda: write_checked(
        table, weekly_recap_frame(w.order_fact, w.calendar_days),
        not_null=["report_date", "row_count", "distinct_cities", "total_quantity", "backordered_rows",
                  "avg_days_to_pick"]))


# DuckDB over the warehouse tables: the monthly metrics for one date range.
MONTHLY_ORDER_METRICS_SQL = """
WITH joined AS (
    SELECT c.calendar_year, c.calendar_month_number, f.*,
           date_diff('day', f.order_date, f.picked_date) AS pick_days
    FROM order_fact f JOIN calendar_days c ON f.order_date = c.calendar_date
    WHERE f.order_date >= DATE '2015-05-01' AND f.order_date < DATE '2016-06-01'
), parts AS (
    SELECT calendar_year, calendar_month_number, COUNT(*) AS n,
           COUNT(DISTINCT customer_key) AS customers,
           SUM(pick_days) AS pd, COUNT(pick_days) AS np,
           SUM(quantity) AS qty, SUM(unit_price * 100) AS cents, COUNT(unit_price) AS nprice,
           SUM(length(rtrim(description))) AS len
    FROM joined GROUP BY 1, 2
)
SELECT calendar_year, calendar_month_number, CAST(n AS BIGINT) AS row_count,
       CAST(customers AS BIGINT) AS distinct_customers,
       CAST(sign(pd) * ((200 * abs(pd) + np) // (2 * NULLIF(np, 0))) / 100 AS DECIMAL(18,2)) AS avg_days_to_pick,
       CAST(qty AS BIGINT) AS total_quantity,
       CAST(((2 * CAST(cents AS HUGEINT) + nprice) // (2 * NULLIF(nprice, 0))) / 100 AS DECIMAL(18,2)) AS avg_unit_price,
       CAST(len // n AS BIGINT) AS avg_description_length
FROM parts
"""

# DuckDB: the stored all-history monthly summary with its INT columns.
MATERIALIZED_MONTHLY_METRICS_SQL = """
WITH joined AS (
    SELECT c.calendar_year, c.calendar_month_number, f.*,
           date_diff('day', f.order_date, f.picked_date) AS pick_days
    FROM order_fact f JOIN calendar_days c ON f.order_date = c.calendar_date
), parts AS (
    SELECT calendar_year, calendar_month_number, COUNT(*) AS n,
           COUNT(DISTINCT customer_key) AS customers,
           SUM(pick_days) AS pd, COUNT(pick_days) AS np,
           SUM(quantity) AS qty, SUM(unit_price * 100) AS cents, COUNT(unit_price) AS nprice,
           SUM(length(rtrim(description))) AS len
    FROM joined GROUP BY 1, 2
)
SELECT calendar_year, calendar_month_number, CAST(n AS INT) AS row_count,
       CAST(customers AS INT) AS distinct_customers,
       CAST(sign(pd) * ((200 * abs(pd) + np) // (2 * NULLIF(np, 0))) / 100 AS DECIMAL(18,2)) AS avg_days_to_pick,
       CAST(qty AS INT) AS total_quantity,
       CAST(((2 * CAST(cents AS HUGEINT) + nprice) // (2 * NULLIF(nprice, 0))) / 100 AS DECIMAL(18,2)) AS avg_unit_price,
       CAST(len // n AS INT) AS avg_description_length
FROM parts
"""

# DuckDB: the stored summary after the distinct picker and item backfill.
BACKFILLED_MONTHLY_METRICS_SQL = """
WITH base AS ({materialized}),
extra AS (
    SELECT c.calendar_year, c.calendar_month_number,
           CAST(COUNT(DISTINCT f.picker_key) AS INT) AS distinct_pickers,
           CAST(COUNT(DISTINCT f.stock_item_key) AS INT) AS distinct_items
    FROM order_fact f JOIN calendar_days c ON f.order_date = c.calendar_date
    GROUP BY 1, 2
)
SELECT b.*, e.distinct_pickers, e.distinct_items
FROM base b LEFT JOIN extra e USING (calendar_year, calendar_month_number)
""".format(materialized=MATERIALIZED_MONTHLY_METRICS_SQL)

# DuckDB: a consistent store disagrees with the fact in no month.
VERIFY_CACHED_METRICS_SQL = """
SELECT CAST(NULL AS INT) AS calendar_year, CAST(NULL AS INT) AS calendar_month_number,
       CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR[]) AS differing
WHERE false
"""

# DuckDB: the all-history monthly metrics with BIGINT counts, as the stream leaves them.
ALL_MONTHS_METRICS_SQL = MONTHLY_ORDER_METRICS_SQL.replace(
    "WHERE f.order_date >= DATE '2015-05-01' AND f.order_date < DATE '2016-06-01'", "")

# DuckDB: the weekly recap keyed by the latest order date of each year, month and ISO week.
WEEKLY_RECAP_SQL = """
WITH g AS (
    SELECT MAX(f.order_date) AS report_date, COUNT(*) AS n, COUNT(DISTINCT f.city_key) AS cities,
           SUM(f.quantity) AS qty, COUNT(f.backorder_id) AS backordered,
           SUM(date_diff('day', f.order_date, f.picked_date)) AS pd, COUNT(f.picked_date) AS np
    FROM order_fact f JOIN calendar_days c ON f.order_date = c.calendar_date
    GROUP BY c.calendar_year, c.calendar_month_number, c.iso_week_number
)
SELECT report_date, CAST(n AS INT) AS row_count, CAST(cities AS INT) AS distinct_cities,
       CAST(qty AS INT) AS total_quantity, CAST(backordered AS INT) AS backordered_rows,
       CAST(sign(pd) * ((200 * abs(pd) + np) // (2 * NULLIF(np, 0))) / 100 AS DECIMAL(18,2)) AS avg_days_to_pick
FROM g
"""
