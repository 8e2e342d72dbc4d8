"""Stored tables: found by name, replaced in one step, with batches and years kept apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.plans.fact_years import FactYears, StoredTable as YearTable
from martkit.sources.store import BatchTable, ConstraintError, StoredTable, stored_tables
from martkit.sources.tables import Warehouse
from warehouse import data_dir


def test_other_sessions_find_the_rows_by_name(spark, database):
    table, other = StoredTable(spark, f"{database}.numbers"), spark.newSession()
    table.commit(spark.range(5))
    assert other.table(f"{database}.numbers").count() == 5
    before = table.read()
    StoredTable(other, f"{database}.numbers").append(other.range(2))
    assert (before.count(), table.read().count()) == (5, 7)
    table.commit(table.read().where("id > 2").withColumn("twice", F.col("id") * 2))  # from its own rows, with a new column
    assert sorted(map(tuple, table.read().collect())) == [(3, 6), (4, 8)]
    with pytest.raises(ValueError):
        table.commit(spark.range(3).select(F.col("id").cast("string")))
    assert table.read().count() == 2


def test_a_failed_write_leaves_the_rows(spark, database):
    table = StoredTable(spark, f"{database}.numbers", "id INT")
    table.commit(spark.range(5))
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        table.commit(spark.range(5).withColumn("id", F.col("id") + 2**40))
    assert table.read().count() == 5


def test_batches_stay_apart(spark, database):
    table = BatchTable(spark, f"{database}.pulls")
    assert [table.add(spark.range(n)).count() for n in (3, 0, 4)] == [3, 0, 4]
    assert table.numbers() == [1, 2, 3] and table.read().count() == 7 and table.batch(1).count() == 3


def test_inventory_finds_tables_under_an_odd_path(spark, scratch):
    spark.sql(f"CREATE DATABASE odd_path LOCATION '{scratch}/a b é%20'")
    table = StoredTable(spark, "odd_path.numbers")
    for n in (5, 6):
        table.commit(spark.range(n))
    assert spark.read.parquet(*stored_tables(spark, "odd_path")["numbers"]).count() == 6


def test_a_stopped_retirement_is_made_good(spark, database, monkeypatch):
    fact = Warehouse(spark, data_dir("sf0.001")).order_fact
    years = FactYears(spark, database, [2013, 2014, 2015, 2016, 2017])
    years.fill(fact)
    expected = sorted(map(tuple, years.summary().select("order_year", "row_count").collect()))
    drop = YearTable.drop

    def stop(table):
        if table.name.endswith("2014"):
            raise RuntimeError("stopped between two years")
        drop(table)

    monkeypatch.setattr(YearTable, "drop", stop)
    with pytest.raises(RuntimeError):
        years.retire(2015)
    assert sorted(map(tuple, years.summary().select("order_year", "row_count").collect())) == expected
    monkeypatch.setattr(YearTable, "drop", drop)
    for _ in range(2):
        years.retire(2015)
        found = sorted(map(tuple, years.summary().select("order_year", "row_count", "is_archived").collect()))
        assert [r[:2] for r in found] == expected and [r[2] for r in found] == [True, True, False, False]
    assert sum(n for _, n in expected) == fact.count()
    years.live[2013].commit(fact.limit(1))
    with pytest.raises(ConstraintError):
        years.retire(2015)


def test_looking_up_an_absent_key_reads_no_rows(spark, database):
    table = StoredTable(spark, f"{database}.orders", key=("order_id",))
    table.commit(spark.range(0, 400_000, 2).select(F.col("id").alias("order_id"), F.hash("id").alias("v")))

    def rows_read(order_id: int) -> int:
        found = table.read().where(F.col("order_id") == order_id)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert rows_read(200_000) > 0 and rows_read(200_001) == 0
