"""Sales reports and period comparisons on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from martkit.plans.reports import order_line_rows, period_over_period, scorecard
from martkit.sources.tables import schema_of

D = dt.date


def fact(spark, rows):
    """Fact rows of (salesperson_key, order_date, quantity, unit_price)."""
    full = [(i + 1, 1, 1, 1, od, None, sp, None, i + 1, None, "d", "p", q, Decimal(p), Decimal("0.150"),
             Decimal(p) * q, Decimal("0"), Decimal(p) * q, 1) for i, (sp, od, q, p) in enumerate(rows)]
    return spark.createDataFrame(full, schema_of("order_fact"))


def test_month_over_month_true_totals_and_pairwise(spark):
    prev, cur = D(2013, 4, 10), D(2013, 5, 10)
    rows = [(1, prev, 1, "10"), (1, prev, 1, "20"), (1, cur, 1, "1"), (1, cur, 1, "2"), (1, cur, 1, "3"),
            (2, cur, 1, "5")]
    df = fact(spark, rows)
    months = (("2013-05-01", "2013-06-01"), ("2013-04-01", "2013-05-01"))
    default = {r[0]: tuple(r[1:]) for r in period_over_period(df, *months).collect()}
    assert default == {1: (Decimal("30.00"), Decimal("6.00"), Decimal("-24.00"), 5),
                       2: (Decimal("0.00"), Decimal("5.00"), Decimal("5.00"), 1)}
    pairwise = {r[0]: tuple(r[1:]) for r in period_over_period(df, *months, pairwise=True).collect()}
    assert pairwise == {1: (Decimal("90.00"), Decimal("12.00"), Decimal("-78.00"), 6)}


def test_scorecard_counts_an_edit_at_noon_on_delivery_day_as_late(spark):
    h = [(1, 9, 2, None, 3, 7, D(2016, 5, 1), D(2016, 5, 3), None, True, None, None, None, None, 1,
          dt.datetime(2016, 5, 3, 12)),
         (2, 9, 2, None, 4, None, D(2016, 5, 1), D(2016, 5, 3), None, False, None, None, None, None, 1,
          dt.datetime(2016, 5, 2, 12))]
    lines = [(10, 1, 5, "x", "box", 5, Decimal("2.00"), Decimal("0.150"), 5, None, 1, dt.datetime(2016, 5, 2)),
             (10, 1, 5, "x", "box", 5, Decimal("2.00"), Decimal("0.150"), 5, None, 1, dt.datetime(2016, 5, 2)),
             (11, 2, 6, "y", "box", 1, None, Decimal("0.100"), 0, None, 1, dt.datetime(2016, 5, 4))]
    rows = order_line_rows(spark.createDataFrame(h, schema_of("order_headers")),
                           spark.createDataFrame(lines, schema_of("order_lines")))
    r = scorecard(rows).first()
    assert (r["line_count"], r["order_count"], r["unit_price_sum"]) == (2, 2, Decimal("2.00"))
    assert (r["backorder_lines"], r["edited_after_delivery"], r["distinct_contacts"]) == (1, 1, 2)
    assert (r["avg_delivery_days"], r["picked_quantity"], r["distinct_items"]) == (2, 5, 2)
    assert abs(r["avg_tax_rate"] - 0.125) < 1e-12
    assert r["latest_line_edit"] == dt.datetime(2016, 5, 4)
