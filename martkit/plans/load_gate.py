"""Judge each day's load of the order fact against what its weekday usually brings.

A baseline of one earlier day would stop normal nights whenever that day was odd. Here each control total is compared with the
median of the thirteen weeks before, and may differ by a multiple of their median distance from it. A load is stopped
only if several totals are off, as those of half or doubled loads are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.quality import CONTROL_TOTALS, daily_control_totals
from martkit.sources.tables import Warehouse

#: Earlier weeks that a day is compared with (an odd number), spreads that it may differ by, and abnormal totals that stop it.
WEEKS, SPREADS, STOPPED_BY = 13, 5, 3


def is_abnormal(value: Column, earlier: Column) -> Column:
    """Whether a total is off, given those of the earlier weeks."""
    middle = lambda values: F.array_sort(values)[WEEKS // 2]
    usual = middle(earlier)
    spread = F.greatest(middle(F.transform(earlier, lambda x: F.abs(x - usual))), F.lit(1))
    return F.abs(value - usual) > SPREADS * spread


def judged_days(totals: DataFrame, days: DataFrame) -> DataFrame:
    """A verdict for each day of ``days`` (calendar_date) from the first to the last order date of ``totals``.

    ``stop`` if three or more control totals are abnormal, ``no_history`` in the first thirteen weeks, else ``pass``; and
    the names of the abnormal totals. Both inputs have one row per day, so the comparison works on few rows.
    """
    first, last = totals.agg(F.min("order_date"), F.max("order_date")).first()
    days = days.select(F.col("calendar_date").alias("order_date")).distinct()
    days = days.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    rows = days.join(totals, "order_date", "left").fillna(0, list(CONTROL_TOTALS))
    earlier = Window.partitionBy(F.dayofweek("order_date")).orderBy(F.unix_date("order_date")).rangeBetween(-7 * WEEKS, -7)
    rows = rows.withColumns({f"__{c}": F.collect_list(c).over(earlier) for c in CONTROL_TOTALS})
    abnormal = [F.when(is_abnormal(F.col(c), F.col(f"__{c}")), F.lit(c)) for c in sorted(CONTROL_TOTALS)]
    known = F.datediff("order_date", F.lit(first).cast("date")) >= 7 * WEEKS
    rows = rows.withColumn("abnormal", F.when(known, F.array_compact(F.array(*abnormal))).otherwise(F.array().cast("array<string>")))
    verdict = F.when(~known, "no_history").when(F.size("abnormal") >= STOPPED_BY, "stop").otherwise("pass")
    return rows.select("order_date", verdict.alias("verdict"), "abnormal")


def judge_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every day's load of the order fact."""
    w = Warehouse(spark, folder)
    return judged_days(daily_control_totals(w.order_fact), w.calendar_days)


def judge_day(fact: DataFrame, calendar: DataFrame, day: dt.date) -> tuple[str, list[str]]:
    """The verdict on one day and its abnormal totals; reads only the weeks that it is compared with.

    A day without rows is judged too, so a load that didn't arrive is stopped.
    """
    weekdays = [day - dt.timedelta(weeks=k) for k in range(WEEKS + 1)]
    totals = daily_control_totals(fact.where(F.col("order_date").isin(weekdays)))
    ends = fact.sparkSession.createDataFrame([(weekdays[0],), (weekdays[-1],)], "order_date DATE")
    first = fact.agg(F.min("order_date")).first()[0]
    if first is None or first > weekdays[-1]:
        return "no_history", []
    totals = ends.join(totals, "order_date", "full")
    found = judged_days(totals, calendar).where(F.col("order_date") == day).first()
    return found["verdict"], found["abnormal"]


_TOTALS = {
    "row_count": "count(*)", "picked_rows": "coalesce(count(picked_date), 0)",
    "distinct_salespeople": "count(DISTINCT salesperson_key)", "quantity_total": "coalesce(sum(quantity), 0)",
    "total_excluding_tax": "coalesce(sum(total_excluding_tax), 0)",
    "rows_not_picked_same_day": "count(*) FILTER (WHERE picked_date IS NULL OR picked_date <> order_date)",
}

# DuckDB: each day's totals against the medians of the thirteen weeks before.
JUDGE_DAILY_LOADS_SQL = f"""
WITH f AS (SELECT order_date, {', '.join(f'{sql} AS {c}' for c, sql in _TOTALS.items())} FROM order_fact GROUP BY order_date),
b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_fact),
d AS (SELECT c.calendar_date AS order_date, {', '.join(f'coalesce({c}, 0) AS {c}' for c in _TOTALS)}
      FROM (SELECT DISTINCT calendar_date FROM calendar_days) c JOIN b ON c.calendar_date BETWEEN lo AND hi
      LEFT JOIN f ON f.order_date = c.calendar_date),
l AS (UNPIVOT (SELECT order_date, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _TOTALS)} FROM d) ON COLUMNS(* EXCLUDE order_date)
      INTO NAME total VALUE v),
p AS (SELECT a.order_date, a.total, a.v, e.v AS earlier, median(e.v) OVER (PARTITION BY a.order_date, a.total) AS usual
      FROM l a JOIN l e ON e.total = a.total AND (a.order_date - e.order_date) % 7 = 0 AND a.order_date - e.order_date BETWEEN 7 AND 91),
j AS (SELECT order_date, total, abs(any_value(v) - any_value(usual)) > 5 * greatest(median(abs(earlier - usual)), 1) AS off
      FROM p GROUP BY order_date, total),
a AS (SELECT order_date, coalesce(list(total ORDER BY total) FILTER (WHERE off), []) AS names FROM j GROUP BY order_date)
SELECT d.order_date, CASE WHEN d.order_date - lo < 91 THEN 'no_history' WHEN len(names) >= 3 THEN 'stop' ELSE 'pass' END AS verdict,
       CASE WHEN d.order_date - lo < 91 THEN [] ELSE names END AS abnormal
FROM d JOIN b ON true LEFT JOIN a USING (order_date)
"""
