"""Backorder chains: from each backordered order to the last order that follows it.

Every order names at most one follow-up, so chains are followed by pointer jumping: each round
joins the pointers with themselves and doubles the distance covered. A chain of a million
orders takes about twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.orders import current_orders
from martkit.sources.store import stage
from martkit.sources.tables import Warehouse


def chain_ends(links: DataFrame) -> DataFrame:
    """Per row of ``links`` (id, to; one row per id): id, the end of its chain and the hops there.

    ``ended`` is false for chains that run into a cycle. In every round the unfinished
    chain nearest to its end finishes, so a round that finishes none leaves only cycles.
    """
    state = stage(links.select("id", "to", F.lit(1).cast("long").alias("hops"), F.lit(False).alias("ended")))
    left, before = state.count(), None
    while left and left != before:
        onward = state.select(F.col("id").alias("at"), F.col("to").alias("next"), F.col("hops").alias("more"),
                              F.col("ended").alias("next_ended"))
        moved = state.where("not ended").join(onward, F.col("to") == F.col("at"), "left").select(
            "id", F.coalesce("next", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"))
        state = stage(state.where("ended").unionByName(moved))
        left, before = state.where("not ended").count(), left
    return state


def follow_backorders(orders: DataFrame) -> DataFrame:
    """Each order with a backorder id, the last order of its chain, and the days and pick time until then."""
    orders = stage(orders.select("order_id", "backorder_id", "order_date", "picking_completed_when"))
    backordered = orders.where("backorder_id is not null")
    known = orders.select(F.col("order_id").alias("known"))
    ends = chain_ends(backordered.join(known, F.col("backorder_id") == F.col("known"), "left_semi")
                      .select(F.col("order_id").alias("id"), F.col("backorder_id").alias("to")))
    found = backordered.join(ends, F.col("order_id") == F.col("id"), "left").select(
        "order_id", "order_date", F.coalesce(~F.col("ended"), F.lit(False)).alias("ends_in_cycle"),
        F.coalesce("hops", F.lit(0)).cast("int").alias("hops"), F.coalesce("to", "order_id").alias("end"))
    last = orders.select(F.col("order_id").alias("final_order_id"), F.col("order_date").alias("final_date"),
                         F.col("picking_completed_when").alias("final_picked_when"))
    done = found.join(last, (F.col("end") == F.col("final_order_id")) & ~F.col("ends_in_cycle"), "left")
    return done.select("order_id", "ends_in_cycle", F.when(~F.col("ends_in_cycle"), F.col("hops")).alias("hops"), "final_order_id",
                       F.datediff("final_date", "order_date").alias("days_to_final"), "final_picked_when")


def backorder_chains(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers wait: each backordered order and the last of its follow-up orders."""
    return follow_backorders(current_orders(Warehouse(spark, folder).order_headers))


# DuckDB: every chain walked order by order.
BACKORDER_CHAINS_SQL = """
WITH RECURSIVE o AS MATERIALIZED (
    SELECT order_id, backorder_id, order_date, picking_completed_when FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1
), walk AS (
    SELECT order_id, order_date AS started, order_id AS here, [order_id] AS passed, false AS cycle
    FROM o WHERE backorder_id IS NOT NULL
    UNION ALL
    SELECT w.order_id, w.started, n.order_id, list_append(w.passed, n.order_id), list_contains(w.passed, n.order_id)
    FROM walk w JOIN o h ON h.order_id = w.here JOIN o n ON n.order_id = h.backorder_id WHERE NOT w.cycle
), ends AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY len(passed) DESC) = 1)
SELECT e.order_id, e.cycle AS ends_in_cycle, CASE WHEN NOT cycle THEN CAST(len(passed) - 1 AS INT) END AS hops,
       CASE WHEN NOT cycle THEN here END AS final_order_id,
       CASE WHEN NOT cycle THEN CAST(date_diff('day', started, l.order_date) AS INT) END AS days_to_final,
       CASE WHEN NOT cycle THEN l.picking_completed_when END AS final_picked_when
FROM ends e JOIN o l ON l.order_id = e.here
"""
