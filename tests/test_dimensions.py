"""Versioned dimensions: as-of lookups and history archiving."""

from __future__ import annotations

import datetime as dt

from martkit.functions import SENTINEL
from martkit.plans.dimensions import archive_history, as_of, employee_history_table, with_history

T = dt.datetime
END = T.fromisoformat(SENTINEL)


def employees(spark, rows):
    full = [(k, 1, "Ann", f"A{k}", True, bytes([k]), vf, vt, 1) for k, vf, vt in rows]
    return spark.createDataFrame(full, "employee_key BIGINT, employee_id INT, employee STRING, preferred_name STRING,"
                                       " is_salesperson BOOLEAN, photo BINARY, valid_from TIMESTAMP_NTZ,"
                                       " valid_to TIMESTAMP_NTZ, lineage_key INT")


def test_as_of_includes_both_ends_unless_left_closed(spark):
    dim = employees(spark, [(1, T(2013, 1, 1), T(2013, 5, 1)), (2, T(2013, 5, 1), END)])
    both = sorted(r["employee_key"] for r in as_of(dim, "2013-05-01 00:00:00").collect())
    left = sorted(r["employee_key"] for r in as_of(dim, "2013-05-01 00:00:00", closed="left").collect())
    assert (both, left) == ([1, 2], [2])


def test_archive_copies_by_default_and_moves_on_request(spark, database):
    dim = employees(spark, [(1, T(2013, 1, 1), T(2014, 1, 1)), (2, T(2014, 1, 1), T(2015, 1, 1)),
                            (3, T(2015, 1, 1), END)])
    history = employee_history_table(spark, f"{database}.copy")
    live, stored = archive_history(dim, history, "employee_key")
    assert with_history(live, stored).count() == 5
    _, again = archive_history(dim, history, "employee_key")
    assert again.count() == 2
    assert sorted(bytes(r["photo"]) for r in again.collect()) == [b"\x01", b"\x02"]
    live, stored = archive_history(dim, employee_history_table(spark, f"{database}.move"), "employee_key", move=True)
    assert sorted(r["employee_key"] for r in with_history(live, stored).collect()) == [1, 2, 3]


def test_a_move_takes_expired_versions_out_of_the_stored_live_table(spark, database):
    table = employee_history_table(spark, f"{database}.live")
    table.commit(employees(spark, [(1, T(2013, 1, 1), T(2014, 1, 1)), (2, T(2014, 1, 1), END)]))
    history = employee_history_table(spark, f"{database}.history")
    for _ in range(2):
        archive_history(table, history, "employee_key", move=True)
        assert [r["employee_key"] for r in table.read().collect()] == [2]
        assert [r["employee_key"] for r in history.read().collect()] == [1]
