"""Repeated fact rows: which of them go, and how many order lines are looked at for it."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from martkit.plans import fact_repair
from martkit.sources.tables import schema_of


def test_only_lines_of_orders_with_equal_rows_are_compared(spark, monkeypatch):
    seen, current_lines = [], fact_repair.current_lines
    monkeypatch.setattr(fact_repair, "current_lines", lambda lines: seen.append(lines.count()) or current_lines(lines))
    day = dt.date(2014, 5, 6)
    row = lambda key, order: (key, 1, 1, 7, day, None, 1, None, order, None, "mug", "Each", 3, None, None, None, None, None, 1)
    # order 1 has two such lines and three rows, order 2 one line and two rows: its other line has moved to order 3
    fact = [row(1, 1), row(2, 1), row(3, 1), row(4, 2), row(5, 2), *[row(10 + n, 10 + n) for n in range(20)]]
    edited = lambda hour: dt.datetime(2014, 5, 6, hour)
    lines = [(1, 1, 70, 3, edited(1)), (2, 1, 70, 3, edited(1)), (3, 2, 70, 3, edited(1)), (4, 2, 70, 3, edited(1)), (4, 3, 70, 3, edited(2))]
    lines += [(10 + n, 10 + n, 70, 3, edited(1)) for n in range(20)]
    w = SimpleNamespace(
        stock_item_versions=spark.createDataFrame([(7, 70)], "stock_item_key LONG, stock_item_id INT"),
        order_lines=spark.createDataFrame(lines, "order_line_id LONG, order_id LONG, stock_item_id INT, quantity INT, last_edited_when TIMESTAMP_NTZ"))
    marked = fact_repair.with_repeats_marked(w, spark.createDataFrame(fact, schema_of("order_fact"))).collect()
    assert len(marked) == len(fact)
    assert {r["order_key"] for r in marked if r["is_repeat"]} == {3, 5}
    assert seen == [5]
