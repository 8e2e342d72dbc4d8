"""Streaming jobs give the batch answer after a stop and restart, with late rows."""

from __future__ import annotations

from warehouse import data_dir, duck, rows_of, sql_rows
from martkit.plans.orders import CURRENT_ORDERS_SQL
from martkit.plans.summaries import ALL_MONTHS_METRICS_SQL
from martkit.sources.tables import Warehouse
from martkit.streaming import monthly_metrics, order_changes


def test_monthly_metrics_stream_survives_a_restart(spark, scratch, database):
    folder = data_dir("sf0.001")
    w = Warehouse(spark, folder)
    fact = w.order_fact
    landing = f"{scratch}/landing"
    # Newest months first, so the second round brings late rows for old months.
    fact.where("order_date >= '2015-01-01'").repartition(3).write.parquet(landing)
    snapshot = f"{database}.snapshot"
    monthly_metrics.run_to_end(spark, landing, w.calendar_days, f"{scratch}/state", f"{scratch}/ckpt", 1,
                               snapshot=snapshot)
    fact.where("order_date < '2015-01-01'").repartition(2).write.mode("append").parquet(landing)
    fact.where("order_date >= '2016-01-01'").limit(0).write.mode("append").parquet(landing)
    query = monthly_metrics.start(spark, landing, w.calendar_days, f"{scratch}/state", f"{scratch}/ckpt", 1)
    query.awaitTermination()
    expected = sql_rows(duck(folder), ALL_MONTHS_METRICS_SQL)
    # The snapshot covers the first run; the later batches are read on top of it.
    assert rows_of(monthly_metrics.current(spark, f"{scratch}/state", snapshot)) == expected
    assert rows_of(monthly_metrics.current(spark, f"{scratch}/state")) == expected


def test_order_stream_never_lets_an_older_version_win(spark, scratch, database):
    folder = data_dir("odd")
    headers = Warehouse(spark, folder).order_headers
    landing = f"{scratch}/landing"
    headers.where("last_edited_when >= '2016-01-01'").write.parquet(landing)
    order_changes.run_to_end(spark, landing, f"{database}.current_orders", f"{scratch}/ckpt", 1)
    headers.where("last_edited_when < '2016-01-01' OR last_edited_when IS NULL").repartition(3) \
        .write.mode("append").parquet(landing)
    out = order_changes.run_to_end(spark, landing, f"{database}.current_orders", f"{scratch}/ckpt", 1)
    assert rows_of(out) == sql_rows(duck(folder), CURRENT_ORDERS_SQL)
