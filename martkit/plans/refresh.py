"""The nightly refresh: one scheduled run chaining extract, merge, validation and summaries.

Steps, in order:

1. incremental extract of order headers modified since the stored high-water mark;
2. merge of the landed batch into the current-orders table;
3. control totals of the day being validated (by default the fact's latest order date);
4. the day's totals against those of the same weekday in earlier weeks;
5. refresh of the stored monthly metrics, for the months of days that changed.

Steps 3 and 4 are checks: the day must have rows, and totals about as usual. A failed check stops the run, so the summary is
not refreshed from a suspect load. The result is the run log, one row per step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.plans.extract import IncrementalExtract
from martkit.plans.load_gate import judge_day
from martkit.plans.orders import current_orders_table
from martkit.plans.summaries import store_monthly_metrics
from martkit.session import run_database
from martkit.sources.remote import FileSource
from martkit.sources.tables import EXTRACT_COLUMNS, Warehouse

# One row per step of a run.
LOG_SCHEMA = "step INT, name STRING, status STRING, row_count BIGINT, detail STRING"


def nightly_run(spark: SparkSession, folder: str, database: str, since: str = "1900-01-01 00:00:00",
                day: str | None = None) -> DataFrame:
    """Run the chain against the warehouse in ``folder``, keeping state in ``database``.

    ``since`` is where the first run begins, by default before any order, so that the
    current-orders table is whole; later runs begin at the stored high-water mark.
    """
    w = Warehouse(spark, folder)
    log: list[tuple] = []

    def record(name: str, status: str, rows: int | None, detail: str = "") -> None:
        log.append((len(log) + 1, name, status, rows, detail))

    batch = IncrementalExtract(spark, FileSource(folder), database).run(since)
    record("extract", "ok", batch.count(), f"modified since {since}")

    table = current_orders_table(spark, f"{database}.current_orders", EXTRACT_COLUMNS)
    current = table.merge(batch)
    record("merge", "ok", current.count(), "current orders after merge")

    fact = w.order_fact
    if day is None:
        day = str(fact.agg(F.max("order_date")).first()[0])
    totals = quality.validate_day(fact, F.lit(day).cast("date")).first()
    ok_rows = totals["row_count"] > 0
    record("validate_day", "ok" if ok_rows else "failed", totals["row_count"], f"order date {day}")

    ok_drift = False
    if ok_rows:
        verdict, abnormal = judge_day(fact, w.calendar_days, dt.date.fromisoformat(day))
        ok_drift = verdict != "stop"
        record("drift", "ok" if ok_drift else "failed", totals["row_count"], f"{verdict}; abnormal: {', '.join(abnormal) or 'none'}")
    else:
        record("drift", "skipped", None, "day validation failed")

    if ok_rows and ok_drift:
        stored = store_monthly_metrics(spark, fact, w.calendar_days, f"{database}.monthly_summary")
        record("refresh_summary", "ok", stored.count(), "monthly metrics stored")
    else:
        record("refresh_summary", "skipped", None, "stopped on a failed check")
    return spark.createDataFrame(log, LOG_SCHEMA)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One nightly run with fresh state; returns its step log."""
    return nightly_run(spark, folder, run_database(spark, "nightly"))
