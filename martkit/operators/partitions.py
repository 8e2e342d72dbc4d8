"""Range partitions and yearly member tables of the order fact.

Two partitioning schemes:

- ``range_partition``: N boundaries give N + 1 partitions with open outer ends, a
  boundary value going to the partition on its right; any date is accepted.
- ``YearlyMembers``: one table per year, each accepting only its half-open year,
  read and written through their union. Reads prune members by the date range
  before any file is listed (a date filter alone cannot prune on a derived year);
  inserts are routed to the member that holds each row, and a batch with any row
  no member accepts, or with a repeated (date, key) pair, is refused whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import date_lit
from martkit.operators.quality import check_primary_key
from martkit.session import task_count
from martkit.sources.store import BatchTable, ConstraintError, stage


def partition_number(col: Column, boundaries: Sequence[str]) -> Column:
    """1 + the number of boundaries at or below the value (a null value is in partition 1)."""
    total = F.lit(1)
    for b in boundaries:
        total = total + F.when(col >= date_lit(b), 1).otherwise(0)
    return total.cast("int")


def range_partition(df: DataFrame, target: str, col: str, boundaries: Sequence[str],
                    tasks: int | None = None, tiebreak: Sequence[str] = ("order_key",)) -> DataFrame:
    """Write ``df`` with one storage partition per range partition and read it back.

    Rows are range-partitioned on (partition number, date, key) before the write,
    so every task writes a contiguous slice of one or two partitions rather than a
    file for every partition, and a date held by many rows still spreads over
    several tasks.
    """
    spark = df.sparkSession
    n = tasks or task_count(df)
    labelled = df.withColumn("partition_number", partition_number(F.col(col), boundaries))
    keys = [col, *[c for c in tiebreak if c in df.columns]]
    # the writer keeps this order, since it begins with the partition column
    ordered = labelled.repartitionByRange(n, "partition_number", *keys).sortWithinPartitions("partition_number", *keys)
    ordered.write.mode("errorifexists").partitionBy("partition_number").parquet(target)
    return spark.read.schema(labelled.schema).parquet(target)


def year_label(col: Column, years: Sequence[int]) -> Column:
    """The member year whose ``[Y-01-01, Y+1-01-01)`` range holds the value, else null."""
    label = F.lit(None).cast("int")
    for y in years:
        label = F.when((col >= date_lit(f"{y}-01-01")) & (col < date_lit(f"{y + 1}-01-01")), F.lit(y)).otherwise(label)
    return label


class YearlyMembers:
    """Yearly members of one stored table, ``name`` being ``database.table``: its partitions by ``table_year``."""

    def __init__(self, spark: SparkSession, name: str, years: Sequence[int], col: str = "order_date",
                 key: Sequence[str] = ("order_date", "order_key")):
        self.spark = spark
        self.table = BatchTable(spark, name, split_by="table_year")
        self.years = list(years)
        self.col = col
        self.key = list(key)

    def unroutable(self, batch: DataFrame) -> DataFrame:
        """Rows no member accepts: a null date or a date outside every member year."""
        return batch.where(year_label(F.col(self.col), self.years).isNull())

    def split(self, df: DataFrame, check_keys: bool = True) -> DataFrame:
        """Fill every member from ``df`` in one pass; rows outside all members are not written.

        With ``check_keys`` each member's (date, key) pairs are checked unique before
        anything is written (a shuffle of ``df``; skip it when the key is already
        unique by construction). ``df`` is then read twice, so it must be a stable
        table; stage anything computed from a changing source first.
        """
        labelled = df.withColumn("table_year", year_label(F.col(self.col), self.years)).where(
            F.col("table_year").isNotNull())
        if check_keys and check_primary_key(labelled, ["table_year", *self.key]).limit(1).count():
            raise ConstraintError("repeated (date, key) pair within a member")
        self._add(labelled)
        return self.union()

    def _add(self, labelled: DataFrame) -> None:
        """Write each member's rows in date order, then show them all in one step."""
        keys = [self.col, *[k for k in self.key if k != self.col]]
        n = task_count(labelled)
        self.table.add(labelled.repartitionByRange(n, "table_year", *keys).sortWithinPartitions("table_year", *keys))

    def union(self, years: Sequence[int] | None = None, view: str | None = None) -> DataFrame:
        """The rows of the given members, or of all, with each row's ``table_year``; optionally as a named view."""
        rows = self.table.read()
        if years is not None:
            rows = rows.where(F.col("table_year").isin(list(years)))
        out = rows.select("table_year", *[c for c in rows.columns if c not in ("table_year", self.table.NUMBER)])
        if view:
            out.createOrReplaceTempView(view)
        return out

    def overlapping(self, lo: str | dt.date, hi: str | dt.date) -> list[int]:
        """Member years whose range meets ``[lo, hi)``."""
        lo_d, hi_d = dt.date.fromisoformat(str(lo)), dt.date.fromisoformat(str(hi))
        return [y for y in self.years if dt.date(y, 1, 1) < hi_d and dt.date(y + 1, 1, 1) > lo_d]

    def read_range(self, lo: str, hi: str) -> DataFrame:
        """Rows with ``lo <= date < hi``, reading only the overlapping members."""
        rows = self.union(self.overlapping(lo, hi))
        return rows.where((F.col(self.col) >= date_lit(lo)) & (F.col(self.col) < date_lit(hi))).drop("table_year")

    def insert(self, batch: DataFrame) -> DataFrame:
        """Route a batch to its members, or refuse it whole; returns the union after the attempt.

        Refused when a row has no member, or a (date, key) pair repeats within the
        batch or already exists in its member. The check reads only the members
        the batch touches, and the batch is staged so the rows checked are the
        rows written. All members show their new rows at once, so a write that stops
        halfway leaves every member as it was.
        """
        staged = stage(batch.withColumn("table_year", year_label(F.col(self.col), self.years)))
        if staged.where(F.col("table_year").isNull()).limit(1).count():
            raise ConstraintError("batch has rows that no member accepts")
        touched = [r["table_year"] for r in staged.select("table_year").distinct().collect()]
        existing = self.union(touched).select("table_year", *self.key)
        if check_primary_key(staged, ["table_year", *self.key], existing).limit(1).count():
            raise ConstraintError("batch repeats a (date, key) pair or meets an existing one")
        self._add(staged)
        return self.union()
