"""Physical plans: filters reach the scan, small dimensions are broadcast, no Python runs per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from warehouse import data_dir
from martkit.plans import reports, summaries, validation
from martkit.plans.orders import current_orders
from martkit.sources.tables import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_the_range_and_broadcasts_the_calendar(spark):
    text = plan(summaries.monthly_order_metrics(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2015-05-01)" in text
    assert "ReadSchema: struct<customer_key:bigint,order_date:date,picked_date:date,description:string," in text


def test_latest_version_is_limited_before_the_shuffle(spark):
    text = plan(current_orders(Warehouse(spark, data_dir("sf0.01")).order_headers))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_daily_drift_scans_the_fact_once(spark):
    text = plan(validation.daily_drift_week_over_week(spark, data_dir("sf0.01")))
    assert text.count("FileScan parquet") == 1


def test_jobs_run_no_python_per_row(spark):
    folder = data_dir("sf0.01")
    for df in (summaries.monthly_order_metrics(spark, folder), reports.sales_scorecard(spark, folder),
               validation.daily_control_totals(spark, folder)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_nightly_run_stops_on_a_failed_check(spark, database):
    from martkit.plans.refresh import nightly_run

    log = nightly_run(spark, data_dir("sf0.001"), database, day="2012-01-01").orderBy("step").collect()
    assert [(r["name"], r["status"]) for r in log] == [
        ("extract", "ok"), ("merge", "ok"), ("validate_day", "failed"), ("drift", "skipped"),
        ("refresh_summary", "skipped")]


def test_nightly_run_passes_on_a_normal_day(spark, database):
    from martkit.plans.refresh import nightly_run

    for _ in range(2):
        log = nightly_run(spark, data_dir("sf0.01"), database).orderBy("step").collect()
        assert [r["status"] for r in log] == ["ok"] * 5


def test_half_and_doubled_loads_are_stopped(spark):
    from martkit.operators.quality import daily_control_totals
    from martkit.plans.load_gate import judge_day, judged_days

    w = Warehouse(spark, data_dir("sf0.1"))
    fact, calendar = w.order_fact, w.calendar_days
    judged = {r["order_date"]: tuple(r)[1:] for r in judged_days(daily_control_totals(fact), calendar).collect()}
    assert sum(v == "stop" for v, _ in judged.values()) < 0.05 * len(judged)
    day = dt.date(2016, 5, 23)
    assert judge_day(fact, calendar, day) == judged[day] and judged[day][0] == "pass"
    own = F.col("order_date") == day
    for load in (fact.where(~own | (F.col("order_key") % 2 == 0)), fact.unionByName(fact.where(own)), fact.where(~own)):
        assert judge_day(load, calendar, day)[0] == "stop"
    assert judge_day(fact, calendar, dt.date(2013, 2, 1)) == ("no_history", [])


def test_the_extent_comes_from_footers(spark):
    from martkit.plans.facts import fact_extent

    text = plan(fact_extent(spark, data_dir("sf0.01")))
    assert "PushedAggregation: [COUNT(*), MIN(order_date), MAX(order_date)]" in text and "BatchScan" in text
