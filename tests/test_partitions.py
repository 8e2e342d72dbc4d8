"""Range partitions and yearly members: boundaries, routing, pruning and refusal."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from warehouse import data_dir
from martkit.operators.partitions import YearlyMembers, partition_number
from martkit.sources.store import ConstraintError
from martkit.sources.tables import Warehouse


def test_boundary_goes_right_and_outer_ends_are_open(spark):
    df = spark.createDataFrame([(dt.date(2013, 6, 1),), (dt.date(2014, 1, 1),), (dt.date(2035, 1, 17),), (None,)],
                               "d DATE")
    got = [r[0] for r in df.select(partition_number(F.col("d"), ["2014-01-01", "2015-01-01", "2016-01-01"])).collect()]
    assert got == [1, 2, 4, 1]


def test_members_prune_route_and_refuse(spark, database):
    fact = Warehouse(spark, data_dir("sf0.001")).order_fact
    members = YearlyMembers(spark, f"{database}.years", [2013, 2014, 2015, 2016])
    union = members.split(fact)
    assert union.count() == fact.count()
    for path in union.inputFiles():
        dates = [r[0] for r in spark.read.parquet(path).select("order_date").toLocalIterator()]
        assert dates == sorted(dates)
    read = members.read_range("2015-07-17", "2015-08-01")
    assert all("table_year=2015" in f for f in read.inputFiles())
    assert read.count() == fact.where((F.col("order_date") >= "2015-07-17") & (F.col("order_date") < "2015-08-01")).count()

    first = fact.orderBy("order_key").limit(1)
    late = first.withColumn("order_date", F.lit("2035-01-17").cast("date"))
    assert members.unroutable(late).count() == 1
    with pytest.raises(ConstraintError):
        members.insert(late)
    with pytest.raises(ConstraintError):
        members.insert(first)
    assert members.union().count() == fact.count()
    fresh = first.withColumn("order_key", F.col("order_key") + 10**9)
    assert members.insert(fresh).count() == fact.count() + 1


def test_split_refuses_a_repeated_date_and_key(spark, database):
    fact = Warehouse(spark, data_dir("sf0.001")).order_fact
    doubled = fact.unionByName(fact.orderBy("order_key").limit(1))
    members = YearlyMembers(spark, f"{database}.years", [2013, 2014, 2015, 2016])
    with pytest.raises(ConstraintError):
        members.split(doubled)


def test_a_write_that_stops_halfway_leaves_all_members(spark, database, monkeypatch):
    fact = Warehouse(spark, data_dir("sf0.001")).order_fact
    members = YearlyMembers(spark, f"{database}.years", [2013, 2014, 2015, 2016])
    members.split(fact)
    batch = fact.where("order_key % 10 = 0").withColumn("order_key", F.when(
        F.col("order_date") < "2016-01-01", F.col("order_key") + 10**9).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    monkeypatch.setattr("martkit.operators.partitions.stage", lambda df: df)  # so that it only fails while it is written
    monkeypatch.setattr("martkit.operators.partitions.check_primary_key", lambda *args: fact.limit(0))
    with pytest.raises(Exception, match="stopped"):
        members.insert(batch)
    assert members.union().count() == fact.count()
