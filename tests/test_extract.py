"""Extracts push their filters to the source and keep an inclusive high-water mark."""

from __future__ import annotations

from warehouse import data_dir
from martkit.plans.extract import IncrementalExtract, extract_in_ranges, source_orders
from martkit.plans.prospects import sample
from martkit.sources.remote import FileSource
import pytest
from pyspark.sql import functions as F


def test_date_bound_is_pushed_to_the_scan(spark):
    rows = source_orders(spark, FileSource(data_dir("sf0.01"))).where(F.col("order_date") >= F.lit("2016-05-01").cast("date"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date," in plan
    assert "comments" not in plan.split("ReadSchema:")[1]


def test_incremental_mark_is_inclusive_and_resumes(spark, database):
    source = FileSource(data_dir("sf0.01"))
    job = IncrementalExtract(spark, source, database)
    first = job.run("2016-05-01 00:00:00")
    mark = job.mark()
    assert mark == first.agg(F.max("last_edited_when")).first()[0]
    again = job.run("2000-01-01 00:00:00")
    assert again.where(F.col("last_edited_when") < F.lit(mark)).count() == 0
    assert again.count() == source_orders(spark, source).where(F.col("last_edited_when") == F.lit(mark)).count()
    assert job.landing.read().count() == first.count() + again.count()


@pytest.mark.parametrize("ranges", [1, 4, 16])
def test_skewed_ids_give_ranges_of_similar_size(spark, scratch, ranges):
    ids = [k**3 for k in range(900)] + [5] * 400 + [10**12] * 30 + [None] * 3
    spark.createDataFrame([(i, k) for k, i in enumerate(ids)], "id LONG, v INT").repartition(4).write.parquet(f"{scratch}/skewed.parquet")
    found = extract_in_ranges(spark, FileSource(scratch), "skewed", "id", ranges, f"{scratch}/landed").orderBy("range_number").collect()
    assert [r["range_number"] for r in found] == list(range(1, len(found) + 1)) and len(found) <= ranges
    assert all(a["last_id"] < b["first_id"] for a, b in zip(found, found[1:]))
    assert max(r["row_count"] for r in found) <= 1.25 * len(ids) / ranges + 401
    landed = sorted(map(tuple, spark.read.parquet(f"{scratch}/landed").collect()), key=repr)
    assert landed == sorted(((i, k) for k, i in enumerate(ids)), key=repr) and sum(r["row_count"] for r in found) == len(ids)


def test_sample_limit_runs_in_the_source_query(spark):
    rows = sample(FileSource(data_dir("sf0.01")), spark, "prospect_list")
    assert rows.count() == 25
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit 25" in plan


def test_a_run_stopped_before_its_mark_is_recorded_is_pulled_again(spark, database, monkeypatch):
    source = FileSource(data_dir("sf0.01"))
    job = IncrementalExtract(spark, source, database)
    first = job.run("2016-05-01 00:00:00")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the mark was recorded")

    crashing = IncrementalExtract(spark, source, database)
    mark = crashing.mark()
    monkeypatch.setattr(crashing.marks, "append", stop)
    try:
        crashing.run("2016-05-01 00:00:00")
    except RuntimeError:
        pass
    restarted = IncrementalExtract(spark, source, database)
    assert restarted.mark() == mark
    again = restarted.run("2016-05-01 00:00:00")
    expected = source_orders(spark, source).where(F.col("last_edited_when") >= F.lit(mark))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert first.count() > 0


def test_bound_at_the_source_after_the_pull_or_from_a_variable_gives_the_same_rows(spark, scratch):
    import datetime as dt

    from martkit.plans.extract import extract_full, extract_since

    source = FileSource(data_dir("sf0.01"))
    pushed = extract_since(spark, source, "2016-05-01", f"{scratch}/pushed")
    full = extract_full(spark, source, f"{scratch}/full")
    after = full.where(F.col("order_date") >= F.lit("2016-05-01").cast("date"))
    full.createOrReplaceTempView("staged_orders")
    bound = spark.sql("SELECT * FROM staged_orders WHERE order_date >= :since", args={"since": dt.date(2016, 5, 1)})
    key = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert key(pushed) == key(after) == key(bound)
    later = extract_since(spark, source, "2016-05-15", f"{scratch}/later")
    assert later.count() <= pushed.count()
    assert later.exceptAll(pushed).count() == 0


def test_enriched_audit_fans_out_over_city_versions_and_prestaged_does_not(spark):
    import datetime as dt
    from decimal import Decimal

    from martkit.plans.extract import AUDIT_COLUMNS, audit_load_enriched_rows, audit_load_prestaged_rows

    day = dt.date(2016, 5, 2)
    audit_schema = ("order_id BIGINT, city STRING, customer STRING, salesperson STRING, picked_by_id INT, "
                    "contact_id BIGINT, backorder_id BIGINT, order_date DATE, expected_delivery_date DATE, "
                    "purchase_order_number STRING, is_undersupply_backordered BOOLEAN, "
                    "picking_completed_when TIMESTAMP_NTZ, last_edited_by INT, last_edited_when TIMESTAMP_NTZ")
    remote = spark.createDataFrame([(7, "Lyon", "Ann", "Bo", None, 1, None, day, day, None, False, None, 1,
                                     dt.datetime(2016, 5, 2))], audit_schema)
    fact = spark.createDataFrame([(7, Decimal("0.150"))], "order_key BIGINT, tax_rate DECIMAL(18,3)")
    cities = spark.createDataFrame([("Lyon",), ("Lyon",), ("Nice",)], "city STRING")
    customers = spark.createDataFrame([("Ann",)], "customer STRING")
    employees = spark.createDataFrame([("Bo",)], "employee STRING")
    enriched = audit_load_enriched_rows(remote, fact, cities, customers, employees, "2016-05-01")
    assert enriched.count() == 2 and enriched.columns == list(AUDIT_COLUMNS)
    staging = remote.join(fact, remote["order_id"] == fact["order_key"], "left")
    assert audit_load_prestaged_rows(staging, "2016-05-01").count() == 1
