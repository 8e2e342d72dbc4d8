"""Numeric and text rules of the warehouse expressions, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.functions import (date_lit, days_between, percent_drift, rounded_mean, rounded_ratio, text_length,
                               trunc_div)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_integer_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -3), (2, -4), (3, None)], "g INT, v INT")
    got = dict((r[0], r[1]) for r in df.groupBy("g").agg(trunc_div(F.sum("v"), F.count("v"))).collect())
    assert got == {1: 1, 2: -3, 3: None}


def test_decimal_average_rounds_once_half_away(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),), (None,)], "v DECIMAL(18,2)")
    row = df.agg(rounded_mean(F.sum("v"), F.count("v"), 2, total_scale=2).alias("m")).first()
    assert row["m"] == Decimal("0.02")


def test_rounded_ratio_handles_signs_and_halves(spark):
    data = [(5, 2), (-5, 2), (1, 3), (-1, 3), (1, 0), (2, -4)]
    got = one(spark, rounded_ratio(F.col("n"), F.col("d"), 0), data, "n BIGINT, d BIGINT")
    assert got == [Decimal(3), Decimal(-3), Decimal(0), Decimal(0), None, Decimal(-1)]


def test_rounded_mean_is_exact_beyond_double_precision(spark):
    # 1.005 exactly at the half: a double quotient would round it down.
    got = one(spark, rounded_mean(F.col("s"), F.col("n"), 2), [(201, 200)], "s BIGINT, n BIGINT")
    assert got == [Decimal("1.01")]


def test_text_length_ignores_trailing_blanks_and_measures_numbers(spark):
    assert one(spark, text_length(F.col("s")), [("ab  ",), ("  ab",), (None,)], "s STRING") == [2, 4, None]
    assert one(spark, text_length(F.col("n")), [(1234,)], "n INT") == [4]
    # A letter followed by a combining accent is two characters.
    assert one(spark, text_length(F.col("s")), [("é",)], "s STRING") == [2]


def test_day_difference_counts_midnights(spark):
    data = [(dt.datetime(2016, 5, 1, 23), dt.datetime(2016, 5, 2, 1))]
    got = one(spark, days_between(F.col("a"), F.col("b")), data, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    assert got == [1]


def test_percent_drift_rounds_operands_and_guards_zero(spark):
    data = [(Decimal("12.90"), Decimal("10.40")), (Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    got = one(spark, percent_drift(F.col("c"), F.col("b")), data, "c DECIMAL(18,2), b DECIMAL(18,2)")
    assert got == [Decimal("30.000000"), None, None]


def test_date_literals_read_both_ways_of_writing(spark):
    row = spark.range(1).select(date_lit("2016-05-07").alias("a"), date_lit("5/7/2016").alias("b"), date_lit(dt.date(2016, 5, 7)).alias("c")).first()
    assert set(row) == {dt.date(2016, 5, 7)}
