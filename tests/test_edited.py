"""The current-orders table: merges, edits and replays, before and after edits are folded in."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martkit.operators import edited
from martkit.plans.orders import current_orders_table, insert_orders, landed_batches
from martkit.sources.store import ConstraintError
from test_changes import T, headers


def notes(df) -> dict:
    found = df.collect()
    assert len({r["order_id"] for r in found}) == len(found)
    return {r["order_id"]: r["delivery_instructions"] for r in found}


@pytest.fixture(params=[0, 4], ids=["folded at once", "folded late"])
def table(spark, database, monkeypatch, request):
    monkeypatch.setattr(edited, "ROWS_PER_EDIT", request.param and 10**9 or 0)
    return current_orders_table(spark, f"{database}.current_orders")


def test_merges_do_not_depend_on_order_or_repeats(spark, table):
    draw = random.Random(3)
    rows = [(draw.randrange(30), None, T(2016, 1, 1) + dt.timedelta(days=draw.randrange(60))) for _ in range(200)]
    rows = [(id, f"{id} at {at}", at) for id, _, at in rows] + [(None, "no id", T(2016, 1, 1)), (99, "no stamp", None)]
    draw.shuffle(rows)
    for k in (0, 100, 50, 150, 50):
        found = table.merge(headers(spark, rows[k:k + 52]))
    latest = {id: max((at for i, _, at in rows if i == id), key=lambda at: at or T.min) for id, _, _ in rows}
    assert notes(found) == {id: "no id" if id is None else "no stamp" if at is None else f"{id} at {at}" for id, at in latest.items()}


def test_edits_write_only_their_own_rows_and_replays_none(spark, database):
    table = current_orders_table(spark, f"{database}.current_orders")
    table.merge(headers(spark, [(k, "old", T(2016, 1, 1)) for k in range(100)]))
    files = table.rows.read().inputFiles()
    late = headers(spark, [(5, "merged", T(2016, 2, 1)), (6, "too late", T(2015, 1, 1))])
    values = {"delivery_instructions": F.lit("edited"), "last_edited_when": F.lit("2016-03-01").cast("timestamp_ntz")}
    for _ in range(2):
        table.merge(late)
        table.update(F.col("order_id").isin(7, 8), values)
        found = table.delete(F.col("order_id") == 9)
        assert table.edits.read().count() == 4 and table.rows.read().inputFiles() == files
        assert notes(found) == {k: {5: "merged", 7: "edited", 8: "edited"}.get(k, "old") for k in range(100) if k != 9}
    table.fold()
    assert notes(table.read()) == notes(found) and table.edits.read().count() == 1
    assert 9 not in notes(table.merge(headers(spark, [(9, "replayed", T(2016, 1, 1))])))
    assert notes(table.merge(headers(spark, [(9, "ordered again", T(2016, 5, 1))])))[9] == "ordered again"


def test_insert_rejects_known_or_repeated_ids(spark, table):
    table.merge(headers(spark, [(1, "x", T(2016, 5, 1))]))
    for bad in ([(1, "dup", T(2000, 1, 1))], [(6, "a", T(2000, 1, 1)), (6, "b", T(2000, 1, 1))]):
        with pytest.raises(ConstraintError):
            insert_orders(table, headers(spark, bad), "2016-06-30 09:00:00")
        assert notes(table.read()) == {1: "x"}
    found = insert_orders(table, headers(spark, [(5, "new", T(2000, 1, 1))]), "2016-06-30 09:00:00")
    assert {r["order_id"]: r["last_edited_when"] for r in found.collect()} == {1: T(2016, 5, 1), 5: T(2016, 6, 30, 9)}


def test_landed_batches_hold_every_row_once(spark):
    rows = headers(spark, [(k, None, at) for k, at in enumerate([None, T(2014, 1, 1), T(2014, 12, 31, 23), T(2016, 1, 1), T(2016, 1, 1)])])
    assert [sorted(notes(b)) for b in landed_batches(rows)] == [[0, 1, 2], [3, 4]]
