"""Extracts from the sales source system and audit loads into the warehouse.

Every extract reads the source through ``martkit.sources.remote`` with the header's
declared schema and the thirteen extract columns, so column pruning and date
filters reach the source (a JDBC ``WHERE`` or a Parquet ``PushedFilters`` entry).
The result is staged as a stable Parquet snapshot that later load steps reuse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import date_lit, ts_lit
from martkit.operators.joins import join_fanout_by_count
from martkit.session import run_database, run_folder
from martkit.sources.remote import FileSource, Source
from martkit.sources.store import BatchTable, ConstraintError, StoredTable, stage
from martkit.sources.tables import EXTRACT_COLUMNS, schema_of

# The source table of order headers.
HEADER_TABLE = "order_headers"

# The fourteen columns an audit row carries: the extract columns with the customer and
# salesperson ids replaced by names, plus the city name.
AUDIT_COLUMNS = (
    "order_id", "city", "customer", "salesperson", "picked_by_id", "contact_id", "backorder_id", "order_date",
    "expected_delivery_date", "purchase_order_number", "is_undersupply_backordered", "picking_completed_when",
    "last_edited_by", "last_edited_when",
)


def source_orders(spark: SparkSession, source: Source, table: str = HEADER_TABLE) -> DataFrame:
    """The source's order headers with the declared schema, projected on the extract columns."""
    return source.table(spark, table, schema_of("order_headers")).select(*EXTRACT_COLUMNS)


def extract_full(spark: SparkSession, source: Source, staging: str, table: str = HEADER_TABLE) -> DataFrame:
    """Every source row, staged as a snapshot every later step reads."""
    return stage(source_orders(spark, source, table), staging)


def extract_since(spark: SparkSession, source: Source, since: str | dt.date, staging: str,
                  table: str = HEADER_TABLE) -> DataFrame:
    """Source rows with ``order_date >= since``; the filter is evaluated at the source."""
    rows = source_orders(spark, source, table).where(F.col("order_date") >= date_lit(since))
    return stage(rows, staging)


def extract_orders_full(spark: SparkSession, folder: str) -> DataFrame:
    """Pull every source order header row and stage it."""
    return extract_full(spark, FileSource(folder), f"{run_folder(spark, 'orders_extract')}")


def extract_orders_since(spark: SparkSession, folder: str, since: str = "2016-05-01") -> DataFrame:
    """Pull the source order header rows dated on or after ``since`` and stage them."""
    return extract_since(spark, FileSource(folder), since, run_folder(spark, "orders_since"))


def range_bounds(rows: DataFrame, column: str, ranges: int) -> list[int]:
    """Ids that cut ``rows`` into at most ``ranges`` ranges of similar size, however unevenly the ids are spread.

    A range ends with its bound; the last one is open. They come from quantiles of the ids that the source really has,
    off by at most a ten-thousandth of all rows. An id with more rows than a range should have ends one range early.
    """
    shares = [k / ranges for k in range(1, ranges)]
    found = rows.select(F.percentile_approx(column, shares, 10_000)).first()[0] if shares else []
    return sorted(set(found or []))


def range_conditions(column: str, bounds: Sequence[int]) -> list[str]:
    """One SQL condition per range; together they hold every row once, rows without an id in the first."""
    if not bounds:
        return ["1 = 1"]
    between = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"{column} <= {bounds[0]} OR {column} IS NULL", *between, f"{column} > {bounds[-1]}"]


def extract_in_ranges(spark: SparkSession, source: Source, table: str, column: str, ranges: int, staging: str) -> DataFrame:
    """Pull and stage a whole source table in parallel id ranges; one row per range with its ids and number of rows.

    Raises ``ConstraintError`` if the source and the staged copy differ in their number of rows.
    """
    rows = source.table(spark, table)
    bounds = range_bounds(rows, column, ranges)
    landed = stage(source.parts(spark, table, range_conditions(column, bounds)), staging)
    if landed.count() != rows.count():
        raise ConstraintError(f"{table} changed while it was pulled")
    number = F.lit(1)
    for bound in bounds:
        number = number + F.when(F.col(column) > bound, 1).otherwise(0)
    found = landed.groupBy(number.alias("n")).agg(F.min(column).alias("first"), F.max(column).alias("last"), F.count(F.lit(1)).alias("row_count"))
    return found.select(F.row_number().over(Window.orderBy("n")).alias("range_number"), F.col("first").alias(f"first_{column}"),
                        F.col("last").alias(f"last_{column}"), "row_count")  # at most one row per range


def extract_lines_in_ranges(spark: SparkSession, folder: str, ranges: int = 16) -> DataFrame:
    """Pull every order line in ranges of order ids found from the source itself."""
    return extract_in_ranges(spark, FileSource(folder), "order_lines", "order_id", ranges, run_folder(spark, "order_lines"))


class IncrementalExtract:
    """Modified-since pulls that keep a high-water mark.

    Each run pulls the rows with ``modified_col >= mark`` (inclusive, so rows at the
    mark arrive again next time), appends them to the landing table and only then
    records the new mark, the greatest value pulled. A run stopped before the mark
    is recorded leaves the old mark, so its rerun pulls the same rows again; the
    landing table is at-least-once and downstream merges are idempotent.
    """

    def __init__(self, spark: SparkSession, source: Source, database: str, table: str = HEADER_TABLE,
                 modified_col: str = "last_edited_when"):
        self.spark = spark
        self.source = source
        self.table = table
        self.modified_col = modified_col
        self.landing = BatchTable(spark, f"{database}.landed_{table}")
        self.marks = StoredTable(spark, f"{database}.marks_{table}", "run INT, mark TIMESTAMP_NTZ, row_count BIGINT")

    def mark(self) -> dt.datetime | None:
        """The last recorded high-water mark, or None before the first run."""
        if not self.marks.exists():
            return None
        row = self.marks.read().orderBy(F.col("run").desc()).first()
        return None if row is None else row["mark"]

    def run(self, since: str | dt.datetime) -> DataFrame:
        """Pull, land and record one batch; returns the batch's rows."""
        mark = self.mark()
        bound = ts_lit(mark if mark is not None else since)
        rows = source_orders(self.spark, self.source, self.table).where(F.col(self.modified_col) >= bound)
        batch = self.landing.add(rows)
        top = batch.agg(F.max(self.modified_col).alias("m"), F.count(F.lit(1)).alias("n")).first()
        new_mark = top["m"] if top["m"] is not None else (mark if mark is not None else since)
        runs = 0 if not self.marks.exists() else self.marks.read().count()
        self.marks.create()
        self.marks.append(self.spark.createDataFrame(
            [(runs + 1, str(new_mark), top["n"])], "run INT, mark STRING, row_count BIGINT")
            .select("run", F.col("mark").cast("timestamp_ntz").alias("mark"), "row_count"))
        return batch


def extract_orders_incremental(spark: SparkSession, folder: str, since: str = "2016-05-01 00:00:00") -> DataFrame:
    """One incremental pull of order headers modified at or after the stored mark (or ``since``)."""
    job = IncrementalExtract(spark, FileSource(folder), run_database(spark, "orders_incremental"))
    return job.run(since)


def audit_load_enriched_rows(remote: DataFrame, fact: DataFrame, city: DataFrame, customer: DataFrame,
                             employee: DataFrame, since: str, min_tax: float = 0.05) -> DataFrame:
    """Recent remote orders matching a fact row taxed at ``min_tax`` or more, with names checked.

    One output row per combination of a remote row, its fact row (fact key equal to
    the order id), and every city, customer and employee version whose name equals
    the remote row's names (exact text; validity ignored, so versions fan out).
    The dimensions are reduced to a count per name before joining.
    """
    recent = remote.where(F.col("order_date") >= date_lit(since)).select(*AUDIT_COLUMNS)
    taxed = fact.where(F.col("tax_rate") >= F.lit(min_tax).cast("decimal(18,3)")).select(
        F.col("order_key").alias("__fact_key"))
    matched = recent.join(taxed, recent["order_id"] == taxed["__fact_key"]).drop("__fact_key")
    return join_fanout_by_count(matched, [("city", city, "city"), ("customer", customer, "customer"),
                                          ("salesperson", employee, "employee")])


def audit_load_prestaged_rows(staging: DataFrame, since: str, min_tax: float = 0.05) -> DataFrame:
    """Recent staged orders carrying a fact key and a tax rate of at least ``min_tax``.

    Every filter is on the staging relation itself, so all of them reach the source.
    """
    return staging.where(
        (F.col("order_date") >= date_lit(since)) & F.col("order_key").isNotNull()
        & (F.col("tax_rate") >= F.lit(min_tax).cast("decimal(18,3)"))
    ).select(*AUDIT_COLUMNS)


def append_audit(audit: BatchTable, rows: DataFrame) -> DataFrame:
    """Append rows to the audit table; returns the rows this load added."""
    return audit.add(rows)


_EXTRACT_SELECT = ", ".join(EXTRACT_COLUMNS)

# DuckDB: every source header row on the extract columns.
EXTRACT_ORDERS_FULL_SQL = f"SELECT {_EXTRACT_SELECT} FROM order_headers"

# DuckDB: source header rows dated on or after 2016-05-01.
EXTRACT_ORDERS_SINCE_SQL = f"SELECT {_EXTRACT_SELECT} FROM order_headers WHERE order_date >= DATE '2016-05-01'"

# DuckDB: the first incremental pull, modified at or after 2016-05-01.
EXTRACT_ORDERS_INCREMENTAL_SQL = (
    f"SELECT {_EXTRACT_SELECT} FROM order_headers WHERE last_edited_when >= TIMESTAMP '2016-05-01 00:00:00'"
)
