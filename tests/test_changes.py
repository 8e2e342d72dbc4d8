"""Row changes: latest versions, checked inserts, updates, deletes and dense keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit import session
from martkit.operators.changes import assign_keys, delete_where, insert_rows, latest_versions, update_where
from martkit.sources.store import ConstraintError
from martkit.sources.tables import schema_of

T = dt.datetime


def headers(spark, rows):
    """Header rows of (order_id, instructions, edited) with other columns defaulted."""
    full = [(oid, 1, 2, None, 3, None, dt.date(2016, 5, 1), dt.date(2016, 5, 2), None, False, None, ins, None,
             None, 1, when) for oid, ins, when in rows]
    return spark.createDataFrame(full, schema_of("order_headers"))


def test_latest_version_wins_and_copies_count_once(spark):
    df = headers(spark, [(1, "old", T(2016, 5, 1)), (1, "new", T(2016, 5, 3)), (1, "new", T(2016, 5, 3)),
                         (2, None, T(2016, 5, 2)), (2, "older", T(2016, 5, 1))])
    got = {r["order_id"]: r["delivery_instructions"] for r in latest_versions(df, "order_id", "last_edited_when").collect()}
    assert got == {1: "new", 2: None}


def test_update_and_delete_keep_unknown_rows(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k BIGINT, v STRING")
    upd = update_where(df, {"v": F.upper("v")}, F.col("k") > 1).collect()
    assert sorted(map(tuple, upd), key=repr) == sorted([(1, "a"), (None, "b"), (3, "C")], key=repr)
    kept = delete_where(df, F.col("k") != 3).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, "b"), (3, "c")], key=repr)


def test_dense_keys_match_a_brute_force_ranking(spark):
    rows = [(i % 7, (i * 37) % 101, f"r{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "a INT, b INT, v STRING").dropDuplicates(["a", "b"])
    keyed = assign_keys(df, ["a", "b"], start=10, step=5, name="key", partitions=6)
    got = sorted((r["a"], r["b"], r["key"]) for r in keyed.collect())
    expected = [(a, b, 10 + 5 * i) for i, (a, b) in enumerate(sorted({(a, b) for a, b, _ in rows}))]
    assert got == expected
    again = sorted((r["a"], r["b"], r["key"]) for r in assign_keys(df, ["a", "b"], 10, 5, "key", 3).collect())
    assert again == expected


def test_insert_rows_stamps_the_batch_and_refuses_a_known_key(spark):
    current = spark.createDataFrame([(1, "a", None)], "k BIGINT, v STRING, at TIMESTAMP_NTZ")
    batch = spark.createDataFrame([(2, "b")], "k INT, v STRING")
    out = insert_rows(current, batch, ["k"], {"at": F.lit("2016-06-30 09:00:00").cast("timestamp_ntz")})
    assert sorted(map(tuple, out.collect()), key=repr) == [(1, "a", None), (2, "b", T(2016, 6, 30, 9))]
    with pytest.raises(ConstraintError):
        insert_rows(current, spark.createDataFrame([(1, "c")], "k INT, v STRING"), ["k"],
                    {"at": F.lit(None).cast("timestamp_ntz")})


def test_many_rows_in_one_partition_are_sorted_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 30)
    assert session.task_count(spark.range(100).coalesce(1)) == 4
    assert session.task_count(spark.range(10).coalesce(1)) == 1
