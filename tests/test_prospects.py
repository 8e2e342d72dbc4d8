"""Quarantine rules and the all-or-nothing typed load on made-up prospect rows."""

from __future__ import annotations

import pytest

from martkit.plans.prospects import PROSPECT_TARGET, load_typed, problems
from martkit.sources.store import ConstraintError, StoredTable

SCHEMA = "id BIGINT, name STRING, address STRING, zip_code STRING, phone STRING, city STRING, country STRING, notes STRING, sid SMALLINT"

# Made-up prospect rows for the test; none is real contact data.
GOOD = (1, "Ann  ", "1 Road", "12345", "555-0100", "Oslo", "Norway", "active  ", 1)
LONG_NOTES = (2, "Bo", "2 Road", "12345-6789", "555-0101", None, "Norway", "a very long note", 2)
DUP_A = (3, "Cy", "3 Road", "12345", "555-0102", "Oslo", "Norway", "", 1)
DUP_B = (3, "Cy", "4 Road", "12345", "555-0102", "Oslo", "Norway", "", 1)


def test_problems_name_every_broken_rule(spark):
    df = spark.createDataFrame([GOOD, LONG_NOTES, DUP_A, DUP_B], SCHEMA)
    got = {(r["id"], r["address"]): (r["problems"], r["accepted"]) for r in problems(df).collect()}
    assert got[(1, "1 Road")] == ([], True)
    assert got[(2, "2 Road")] == (["null:city", "too_long:notes", "too_long:zip_code"], False)
    assert got[(3, "3 Road")] == (["duplicate_id"], False)


def test_typed_load_is_all_or_nothing(spark, database):
    target = StoredTable(spark, f"{database}.typed", PROSPECT_TARGET, key=("id",))
    with pytest.raises(ConstraintError):
        load_typed(spark.createDataFrame([GOOD, DUP_A, DUP_B], SCHEMA), target)
    assert target.read().count() == 0
    loaded = load_typed(spark.createDataFrame([GOOD], SCHEMA), target).collect()
    assert [tuple(r) for r in loaded] == [GOOD]


def test_an_id_beyond_int_is_named_and_not_accepted(spark):
    wide = (2**40, "Di", "5 Road", "12345", "555-0103", "Oslo", "Norway", "", 1)
    row = problems(spark.createDataFrame([wide], SCHEMA)).first()
    assert (row["problems"], row["accepted"]) == (["bad_type:id"], False)
