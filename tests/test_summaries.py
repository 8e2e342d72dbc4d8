"""Stored monthly metrics: backfill leaves unknown months null; verification finds planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from warehouse import data_dir
from martkit.plans.summaries import (backfill_monthly, monthly_summary_table, store_monthly_metrics,
                                     verify_monthly)
from martkit.sources.store import StoredTable
from martkit.sources.tables import Warehouse


def test_backfill_and_verify_on_planted_faults(spark, database):
    w = Warehouse(spark, data_dir("sf0.001"))
    name = f"{database}.summary"
    stored = store_monthly_metrics(spark, w.order_fact, w.calendar_days, name)
    # A made-up month with no fact rows, and a tampered quantity for January 2014.
    extra = stored.limit(1).withColumn("calendar_year", F.lit(2012))
    tampered = stored.withColumn("total_quantity", F.when(
        (F.col("calendar_year") == 2014) & (F.col("calendar_month_number") == 1),
        F.col("total_quantity") + 1).otherwise(F.col("total_quantity")))
    table = monthly_summary_table(spark, name)
    table.commit(tampered.unionByName(extra))
    filled = backfill_monthly(table, w.order_fact, w.calendar_days)
    ghost = filled.where("calendar_year = 2012").first()
    assert ghost["distinct_pickers"] is None and ghost["distinct_items"] is None
    assert filled.where("calendar_year > 2012 AND distinct_items IS NULL").count() == 0
    found = {(r[0], r[1]): (r["status"], r["differing"])
             for r in verify_monthly(StoredTable(spark, name), w.order_fact, w.calendar_days).collect()}
    ghost_key = (2012, ghost["calendar_month_number"])
    assert found == {ghost_key: ("missing_in_fact", []), (2014, 1): ("differs", ["total_quantity"])}


def test_a_week_spanning_two_months_gives_two_recap_rows(spark):
    import datetime as dt
    from decimal import Decimal

    from martkit.plans.summaries import weekly_recap_frame
    from martkit.sources.tables import schema_of

    w = Warehouse(spark, data_dir("sf0.001"))
    rows = [(i + 1, 1, 1, 1, d, d, 2, None, i + 1, None, "x", "box", 1, Decimal("1.00"), Decimal("0.150"),
             Decimal("1.00"), Decimal("0.15"), Decimal("1.15"), 1)
            for i, d in enumerate([dt.date(2016, 5, 31), dt.date(2016, 6, 1)])]
    recap = weekly_recap_frame(spark.createDataFrame(rows, schema_of("order_fact")), w.calendar_days)
    assert sorted(r["report_date"] for r in recap.collect()) == [dt.date(2016, 5, 31), dt.date(2016, 6, 1)]


def test_monthly_estimates_from_stored_daily_sketches_refresh_by_day(spark, database):
    from martkit.plans.summaries import daily_sketches, fact_with_calendar, monthly_from_daily, monthly_metrics

    w = Warehouse(spark, data_dir("sf0.01"))
    joined = fact_with_calendar(w.order_fact, w.calendar_days)
    daily = StoredTable(spark, f"{database}.daily")
    daily.commit(daily_sketches(joined.where("order_date < '2016-01-01'")))
    daily.append(daily_sketches(joined.where("order_date >= '2016-01-01'")))
    rolled = {(r[0], r[1]): r for r in monthly_from_daily(daily.read()).collect()}
    exact = {(r[0], r[1]): r for r in monthly_metrics(joined).collect()}
    assert rolled.keys() == exact.keys()
    for k, r in exact.items():
        got = rolled[k]
        assert [got[c] for c in ("row_count", "avg_days_to_pick", "total_quantity", "avg_unit_price",
                                 "avg_description_length")] == [
            r[c] for c in ("row_count", "avg_days_to_pick", "total_quantity", "avg_unit_price",
                           "avg_description_length")]
        assert abs(got["distinct_customers"] - r["distinct_customers"]) <= 0.05 * r["distinct_customers"]


def test_a_new_day_refreshes_only_its_month(spark, database):
    from martkit.plans.summaries import fact_with_calendar, monthly_metrics

    w, name = Warehouse(spark, data_dir("sf0.001")), f"{database}.monthly_summary"
    fact = w.order_fact.withColumn("customer_key", F.expr("CASE WHEN order_key % 50 = 0 THEN NULL ELSE customer_key * 20000 END"))
    day = fact.where("order_date < '2016-03-01'").agg(F.max("order_date")).first()[0]
    store_monthly_metrics(spark, fact.where(F.col("order_date") < day), w.calendar_days, name)
    table = monthly_summary_table(spark, name)
    marked = table.read().withColumn("total_quantity", F.col("total_quantity") + 1)  # shows which months are computed again
    table.commit(marked)
    expected = {r[:2]: tuple(r) for r in marked.collect()}
    fresh = monthly_metrics(fact_with_calendar(fact.where(F.col("order_date") <= day), w.calendar_days))
    expected |= {r[:2]: tuple(r) for r in fresh.where(f"calendar_year = {day.year} AND calendar_month_number = {day.month}").collect()}
    for _ in range(2):
        found = store_monthly_metrics(spark, fact.where(F.col("order_date") <= day), w.calendar_days, name)
        assert {r[:2]: tuple(r) for r in found.collect()} == expected
    gone = store_monthly_metrics(spark, fact.where("order_date < '2016-02-01'"), w.calendar_days, name)
    assert (2016, 2) not in {r[:2] for r in gone.collect()} and gone.count() == len(expected) - 1
