"""Versioned (type 2) dimensions: versions of an entity, versions valid at an instant,
change counts, and the history table that expired versions are archived to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import sentinel, ts_lit
from martkit.session import run_database
from martkit.sources.store import StoredTable
from martkit.sources.tables import SCHEMAS, Warehouse


def versions_of(dim: DataFrame, business_key: str, value) -> DataFrame:
    """Every version of one entity; an absent key gives no rows."""
    return dim.where(F.col(business_key) == F.lit(value))


def as_of(dim: DataFrame, at: str | dt.datetime, closed: str = "both") -> DataFrame:
    """Versions valid at an instant.

    ``closed="both"`` includes both interval ends, so where one version ends and the
    next begins at ``at`` both are returned; ``closed="left"`` keeps only the later.
    """
    t = ts_lit(at)
    if closed == "both":
        return dim.where((F.col("valid_from") <= t) & (F.col("valid_to") >= t))
    if closed == "left":
        return dim.where((F.col("valid_from") <= t) & (F.col("valid_to") > t))
    raise ValueError("closed must be 'both' or 'left'")


def change_counts(dim: DataFrame, name: str, lo: str, hi: str, predicate: Column | None = None) -> DataFrame:
    """Versions that began in ``[lo, hi)``, counted per ``name`` (optionally only matching rows)."""
    rows = dim.where((F.col("valid_from") >= ts_lit(lo)) & (F.col("valid_from") < ts_lit(hi)))
    if predicate is not None:
        rows = rows.where(predicate)
    return rows.groupBy(name).agg(F.count(F.lit(1)).alias("version_count"))


def expired(valid_to: str = "valid_to") -> Column:
    """True for a version closed before the end of time."""
    return F.coalesce(F.col(valid_to) != sentinel(), F.lit(False))


def archive_history(dim: DataFrame | StoredTable, history: StoredTable, key: str,
                    move: bool = False) -> tuple[DataFrame, DataFrame]:
    """Append expired versions the history does not hold yet; returns (live, history).

    By default the live dimension is returned unchanged, so expired versions then
    exist in both; with ``move=True`` the live result drops them, and live plus
    history equals the original rows. If the dimension is a stored table, a move also
    gives that table a new version without them, once the history holds them. Only
    new versions are written to the history (an appended folder), so a rerun adds nothing.
    """
    history.create()
    rows = dim.read() if isinstance(dim, StoredTable) else dim
    held = history.read().select(key)
    new = rows.where(expired()).join(held, key, "left_anti")
    stored = history.append(new)
    if not move:
        return rows, stored
    live = rows.where(~expired())
    return (dim.commit(live) if isinstance(dim, StoredTable) else live), stored


def with_history(live: DataFrame, history: DataFrame, view: str | None = None) -> DataFrame:
    """One relation over the live and history tables, repeats kept, optionally as a named view."""
    union = live.unionByName(history)
    if view:
        union.createOrReplaceTempView(view)
    return union


def employee_history_table(spark: SparkSession, name: str) -> StoredTable:
    return StoredTable(spark, name, SCHEMAS["employee_versions"], key=("employee_key",))


def city_versions_of(spark: SparkSession, folder: str, city_id: int = 5) -> DataFrame:
    """Every version of one city."""
    return versions_of(Warehouse(spark, folder).city_versions, "city_id", city_id)


def city_as_of(spark: SparkSession, folder: str, at: str = "2013-05-01 00:00:00",
               closed: str = "both") -> DataFrame:
    """City versions valid at an instant, both ends included by default."""
    return as_of(Warehouse(spark, folder).city_versions, at, closed)


def salesperson_change_counts(spark: SparkSession, folder: str, lo: str = "2016-05-01",
                              hi: str = "2016-06-01") -> DataFrame:
    """Salesperson versions that began in May 2016, per employee name."""
    emp = Warehouse(spark, folder).employee_versions
    return change_counts(emp, "employee", lo, hi, F.col("is_salesperson"))


def archive_employee_history(spark: SparkSession, folder: str, move: bool = False) -> DataFrame:
    """Copy expired employee versions into a new columnar history table; returns the history.

    With ``move`` they also leave the live table, a stored copy of the folder's, which itself is only read.
    """
    emp = Warehouse(spark, folder).employee_versions
    if move:
        live = employee_history_table(spark, f"{run_database(spark, 'employee_live')}.employee_live")
        live.commit(emp)
        emp = live
    history = employee_history_table(spark, f"{run_database(spark, 'employee_history')}.employee_history")
    return archive_history(emp, history, "employee_key", move)[1]


def employee_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """The live employee dimension and its freshly archived history as one view."""
    emp = Warehouse(spark, folder).employee_versions
    history = employee_history_table(spark, f"{run_database(spark, 'employee_history')}.employee_history")
    live, stored = archive_history(emp, history, "employee_key")
    return with_history(live, stored, view="employee_with_history")


# DuckDB: every version of city 5.
CITY_VERSIONS_OF_SQL = "SELECT * FROM city_versions WHERE city_id = 5"

# DuckDB: city versions valid at 2013-05-01, both ends included.
CITY_AS_OF_SQL = """
SELECT * FROM city_versions
WHERE valid_from <= TIMESTAMP '2013-05-01 00:00:00' AND valid_to >= TIMESTAMP '2013-05-01 00:00:00'
"""

# DuckDB: salesperson versions begun in May 2016, per name.
SALESPERSON_CHANGE_COUNTS_SQL = """
SELECT employee, COUNT(*) AS version_count FROM employee_versions
WHERE is_salesperson AND valid_from >= TIMESTAMP '2016-05-01' AND valid_from < TIMESTAMP '2016-06-01'
GROUP BY employee
"""

# DuckDB: expired employee versions.
ARCHIVE_EMPLOYEE_HISTORY_SQL = """
SELECT * FROM employee_versions WHERE valid_to <> TIMESTAMP '9999-12-31 23:59:59.999999'
"""

# DuckDB: live employees plus their expired versions again.
EMPLOYEE_WITH_HISTORY_SQL = f"SELECT * FROM employee_versions UNION ALL {ARCHIVE_EMPLOYEE_HISTORY_SQL}"
