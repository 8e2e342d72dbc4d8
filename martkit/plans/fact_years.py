"""Order fact kept as one table per year, with old years moved to an archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martkit.sources.store import ConstraintError, StoredTable
from martkit.sources.tables import FACT_COLUMNS, SCHEMAS


def fingerprints(rows: DataFrame) -> dict[int, tuple]:
    """Per year the number of rows and a sum over hashes of whole rows; equal for equal rows in any order."""
    found = rows.groupBy(F.year("order_date")).agg(F.count(F.lit(1)), F.sum(F.xxhash64(*FACT_COLUMNS).cast(DecimalType(38, 0))))
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def rows_of(tables: list[StoredTable]) -> DataFrame:
    """The rows of several tables together."""
    return reduce(DataFrame.unionByName, [t.read() for t in tables])


class FactYears:
    """Live and archived yearly tables in one database; a year is read from its live table while it has one."""

    def __init__(self, spark: SparkSession, database: str, years: list[int]):
        self.spark = spark
        self.years = years
        self.live = {y: StoredTable(spark, f"{database}.order_fact_{y}", SCHEMAS["order_fact"]) for y in years}
        self.archive = {y: StoredTable(spark, f"{database}.order_fact_archive_{y}", SCHEMAS["order_fact"]) for y in years}

    def _store(self, rows: DataFrame, tables: dict[int, StoredTable]) -> None:
        """Write the rows of all the tables' years in one pass, then make each year's folder its table."""
        folder = next(iter(tables.values())).new_folder()
        dated = rows.select(*FACT_COLUMNS, F.year("order_date").alias("order_year"))
        dated.where(F.col("order_year").isin(list(tables))).write.partitionBy("order_year").parquet(folder)
        written = self.spark.read.schema(dated.schema).parquet(folder).select("order_year").distinct().collect()
        for year, table in tables.items():
            if (year,) in written:
                table.publish(f"{folder}/order_year={year}", rows.select(*FACT_COLUMNS).schema)
            else:
                table.create()

    def fill(self, fact: DataFrame) -> None:
        """Store each year's rows in its live table."""
        self._store(fact, self.live)

    def retire(self, keep_from: int) -> None:
        """Move every year before ``keep_from`` to the archive and drop its live table.

        Live tables are dropped only once the archive holds the same rows. A run that stopped
        halfway left either the live table alone or two equal ones, so repeating it is safe.
        If a year was archived earlier with other rows, ``ConstraintError`` is raised and no table is dropped.
        """
        due = [y for y in self.years if y < keep_from and self.live[y].exists()]
        if not due:
            return
        new = {y: self.archive[y] for y in due if not self.archive[y].exists()}
        if new:
            self._store(rows_of([self.live[y] for y in new]), new)
        live, archived = (fingerprints(rows_of([tables[y] for y in due])) for tables in (self.live, self.archive))
        if live != archived:
            raise ConstraintError(f"the archive differs from the live tables in {sorted(y for y in due if live.get(y) != archived.get(y))}")
        for year in due:
            self.live[year].drop()

    def read(self, view: str | None = None) -> DataFrame:
        """All years' rows with ``order_year`` and ``is_archived``, optionally as a named view."""
        out = self.spark.createDataFrame([], f"order_year INT, is_archived BOOLEAN, {SCHEMAS['order_fact']}")
        for year in self.years:
            table = self.live[year] if self.live[year].exists() else self.archive[year]
            if table.exists():
                out = out.unionByName(table.read().select(F.lit(year).alias("order_year"),
                                                          F.lit(table is self.archive[year]).alias("is_archived"), "*"))
        if view:
            out.createOrReplaceTempView(view)
        return out

    def summary(self) -> DataFrame:
        """Where each year's rows are, and their number, quantity and value."""
        return self.read().groupBy("order_year", "is_archived").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("quantity").cast("long").alias("quantity_total"),
            F.sum("total_excluding_tax").cast(DecimalType(28, 2)).alias("total_excluding_tax"))
