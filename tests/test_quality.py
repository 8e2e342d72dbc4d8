"""Validation totals, profiles and checks on planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.sources.store import ConstraintError, StoredTable
from martkit.sources.tables import schema_of

D = dt.date


def fact_rows(spark, rows):
    """Fact rows with the given (order_date, picked_date, salesperson, quantity, excl) and defaults."""
    full = [(i + 1, 1, 1, 1, od, pd, sp, None, i + 1, None, "item", "box", q, Decimal("1.00"), Decimal("0.150"),
             ex, Decimal("0.00"), ex, 1) for i, (od, pd, sp, q, ex) in enumerate(rows)]
    return spark.createDataFrame(full, schema_of("order_fact"))


def test_empty_day_gives_zero_counts_and_null_sums(spark):
    fact = fact_rows(spark, [(D(2016, 5, 7), D(2016, 5, 7), 2, 3, Decimal("3.00"))])
    row = quality.validate_day(fact, F.lit("2016-05-08").cast("date")).first()
    assert (row["row_count"], row["distinct_salespeople"]) == (0, 0)
    assert row["picked_rows"] is None and row["quantity_total"] is None
    assert row["total_excluding_tax"] is None and row["rows_not_picked_same_day"] is None


def test_drift_against_empty_baseline_is_null_percent(spark):
    fact = fact_rows(spark, [(D(2016, 5, 7), None, 2, 3, Decimal("12.90")),
                             (D(2016, 5, 7), D(2016, 5, 8), 3, 1, Decimal("0.00"))])
    row = quality.validate_drift(fact, F.lit("2016-05-07").cast("date"), F.lit("2016-04-30").cast("date")).first()
    assert row["row_count_delta"] == 2 and row["row_count_percent_delta"] is None
    assert row["quantity_total_delta"] is None


def test_drift_rounds_money_to_whole_units(spark):
    fact = fact_rows(spark, [(D(2016, 5, 7), None, 2, 3, Decimal("12.90")),
                             (D(2016, 4, 30), None, 2, 3, Decimal("10.40"))])
    row = quality.validate_drift(fact, F.lit("2016-05-07").cast("date"), F.lit("2016-04-30").cast("date")).first()
    assert row["total_excluding_tax_delta"] == Decimal("2.50")
    assert row["total_excluding_tax_percent_delta"] == Decimal("30.000000")


def test_daily_drift_equals_single_day_drift(spark):
    fact = fact_rows(spark, [(D(2016, 5, 7), None, 2, 3, Decimal("12.90")),
                             (D(2016, 4, 30), D(2016, 4, 30), 2, 4, Decimal("10.40")),
                             (D(2016, 4, 30), None, 5, 1, Decimal("1.10"))])
    daily = {r["order_date"]: r for r in quality.daily_drift(fact).collect()}
    single = quality.validate_drift(fact, F.lit("2016-05-07").cast("date"), F.lit("2016-04-30").cast("date")).first()
    assert daily[D(2016, 5, 7)].asDict() == {"order_date": D(2016, 5, 7), **single.asDict()}


def test_condition_unknown_passes(spark):
    fact = fact_rows(spark, [(D(2016, 5, 7), D(2016, 5, 6), 2, 3, Decimal("1.00")),
                             (D(2016, 5, 7), None, 2, 3, Decimal("1.00")),
                             (D(2016, 5, 7), D(2016, 5, 7), 2, 3, Decimal("1.00"))])
    bad = quality.check_condition(fact, F.col("picked_date") >= F.col("order_date")).collect()
    assert [r["order_key"] for r in bad] == [1]


def test_primary_key_reports_repeats_nulls_and_existing(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "d"), (3, "e")],
                                  "k BIGINT, v STRING")
    existing = spark.createDataFrame([(3,), (4,)], "k BIGINT")
    got = {r["k"]: (r["batch_rows"], r["existing_rows"])
           for r in quality.check_primary_key(batch, ["k"], existing).collect()}
    assert got == {1: (2, 0), None: (2, 0), 3: (1, 1)}


def test_profiles_of_made_up_rows(spark):
    df = spark.createDataFrame([(1234, "ab  "), (7, None), (7, "  c")], "id BIGINT, name STRING")
    lengths = quality.profile_lengths(df).first()
    assert (lengths["id_length"], lengths["name_length"], lengths["row_count"]) == (4, 3, 3)
    nulls = quality.profile_nulls(df).first()
    assert (nulls["id_null_count"], nulls["name_null_count"]) == (0, 1)
    assert quality.profile_nulls(df.limit(0)).first()["name_null_count"] is None


def test_checked_write_rejects_and_keeps_earlier_version(spark, database):
    table = StoredTable(spark, f"{database}.t", "k INT, v INT", key=("k",)).create()
    table.commit(spark.createDataFrame([(1, 10)], "k INT, v INT"))
    for bad in ([(2, 1), (2, 2)], [(3, None)], [(2**40, 1)]):
        with pytest.raises(ConstraintError):
            quality.write_checked(table, spark.createDataFrame(bad, "k BIGINT, v INT"))
    assert [tuple(r) for r in table.read().collect()] == [(1, 10)]
    quality.write_checked(table, spark.createDataFrame([(5, 50)], "k BIGINT, v INT"))
    assert [tuple(r) for r in table.read().collect()] == [(5, 50)]


def test_append_by_position_and_reread_from_a_new_handle(spark, database):
    table = StoredTable(spark, f"{database}.p", "k INT, v STRING").create()
    table.append(spark.createDataFrame([(1, "a")], "x BIGINT, y STRING"), by_position=True)
    table.append(spark.createDataFrame([("b", 2)], "v STRING, k INT"))
    fresh = StoredTable(spark, f"{database}.p")
    assert sorted(tuple(r) for r in fresh.read().collect()) == [(1, "a"), (2, "b")]


def test_check_columns_counts_values_that_do_not_fit(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    df = spark.createDataFrame([(1, "ab"), (2**40, None), (3, "abcdef  ")], "id BIGINT, name STRING")
    target = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
    got = {r["column_name"]: tuple(r)[1:] for r in quality.check_columns(df, target, {"name": 5}).collect()}
    assert got == {"id": (0, 0, 1), "name": (1, 1, 0)}
