"""The foreign prospect list: sample, profile, check, quarantine and load into a typed table.

The partner sends raw text. Before typing it the list is sampled at the source and
profiled; the typed target allows no nulls, a unique ``id`` that fits ``INT`` and
fixed character widths (trailing blanks not counted). Loading is all or nothing;
the quarantine split names every broken rule per row instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType, StringType, StructField, StructType

from martkit.functions import text_length
from martkit.operators import quality
from martkit.session import run_database
from martkit.sources.remote import FileSource, Source
from martkit.sources.store import StoredTable, stage
from martkit.sources.tables import Warehouse

# The typed target of the prospect list.
PROSPECT_TARGET = StructType([
    StructField("id", IntegerType()), StructField("name", StringType()), StructField("address", StringType()),
    StructField("zip_code", StringType()), StructField("phone", StringType()), StructField("city", StringType()),
    StructField("country", StringType()), StructField("notes", StringType()), StructField("sid", ShortType()),
])
# Character widths of the typed target's text columns.
PROSPECT_WIDTHS = {"name": 50, "address": 100, "zip_code": 5, "phone": 12, "city": 40, "country": 60,
                   "notes": 10}

# The sample pulled from the source, in its own dialect.
SAMPLE_QUERY = "SELECT * FROM {prospects} LIMIT 25"


def sample(source: Source, spark: SparkSession, table: str, query: str = SAMPLE_QUERY) -> DataFrame:
    """A small sample taken by a query in the source's dialect, so the limit runs at the source."""
    return source.query(spark, query, {"prospects": table})


def extract_source_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Any 25 rows of the prospect list, limited in the source query."""
    return sample(FileSource(folder), spark, "prospect_list")


def profile_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value of every prospect column and the row count."""
    return quality.profile_lengths(Warehouse(spark, folder).prospect_list)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per prospect column."""
    return quality.profile_nulls(Warehouse(spark, folder).prospect_list)


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per target column: nulls, too-wide text and values that do not fit the target type."""
    return quality.check_columns(Warehouse(spark, folder).prospect_list, PROSPECT_TARGET, PROSPECT_WIDTHS)


def problems(df: DataFrame, widths: dict[str, int] = PROSPECT_WIDTHS, key: str = "id",
             target: StructType = PROSPECT_TARGET) -> DataFrame:
    """Each row with ``problems`` (sorted, distinct rule names) and ``accepted``.

    Rules: ``null:<column>``, ``too_long:<column>`` (trailing blanks not counted),
    ``duplicate_id``, and ``bad_type:<column>`` for a value the typed target cannot
    hold (an id beyond ``INT``), so every accepted row can be written as typed.
    Key repeats are counted by a grouped aggregate joined back on the key, so a
    key held by many rows is split by adaptive skew handling rather than a window.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__key_rows"))
    rows = df.join(counts, df[key].eqNullSafe(counts[key]), "left").drop(counts[key])
    rules: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in df.columns]
    rules += [F.when(text_length(F.col(c)) > w, F.lit(f"too_long:{c}")) for c, w in widths.items()]
    rules.append(F.when(F.col("__key_rows") > 1, F.lit("duplicate_id")))
    rules += [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                     F.lit(f"bad_type:{f.name}"))
              for f in target if f.name in df.columns and f.dataType != df.schema[f.name].dataType]
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    return rows.select(*df.columns, found.alias("problems")).withColumn("accepted", F.size("problems") == 0)


def quarantine(df: DataFrame, target: StoredTable, rejects: StoredTable) -> DataFrame:
    """Write accepted rows to the typed target and the rest, with problems, to a quarantine table.

    The split is staged once so both writes see the same rows; returns every row
    with its problems and verdict.
    """
    checked = stage(problems(df))
    target.append(checked.where("accepted").select(*df.columns))
    rejects.append(checked.where(~F.col("accepted")))
    return checked


def quarantine_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Split the prospect list into loadable rows and rows that break a named rule."""
    prospects = Warehouse(spark, folder).prospect_list
    database = run_database(spark, "prospects")
    target = StoredTable(spark, f"{database}.typed", PROSPECT_TARGET, key=("id",))
    rejects = StoredTable(spark, f"{database}.quarantine")
    return quarantine(prospects, target, rejects)


def cleaned(df: DataFrame) -> DataFrame:
    """Prospects without outer spaces, with five-digit zip codes and phones as 999-999-9999; equal rows count once.

    What doesn't look like a zip code with its +4 part or like a phone of ten digits (after a leading 1) stays as it is.
    """
    text = {f.name: F.trim(F.col(f.name)) for f in df.schema if isinstance(f.dataType, StringType)}
    zip_code, phone = text["zip_code"], text["phone"]
    digits = F.regexp_replace(phone, "[^0-9]", "")
    text["zip_code"] = F.when(zip_code.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.left(zip_code, F.lit(5))).otherwise(zip_code)
    text["phone"] = F.when(digits.rlike(r"\A1?[0-9]{10}\z"), F.regexp_replace(
        F.right(digits, F.lit(10)), "^(...)(...)(....)$", "$1-$2-$3")).otherwise(phone)
    return df.withColumns(text).dropDuplicates()


def clean_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the prospect list, load what then fits the typed target and quarantine the rest with its problems."""
    database = run_database(spark, "clean_prospects")
    target = StoredTable(spark, f"{database}.typed", PROSPECT_TARGET, key=("id",))
    quarantine(cleaned(Warehouse(spark, folder).prospect_list), target, StoredTable(spark, f"{database}.quarantine"))
    return target.read()


def load_typed(df: DataFrame, target: StoredTable, renames: dict[str, str] | None = None) -> DataFrame:
    """Check the whole batch, then write it to the typed target, or write nothing.

    ``renames`` maps source column names to target names (a source may spell a
    column differently). Raises ``ConstraintError`` naming the broken rules when
    any row fails.
    """
    for src, dst in (renames or {}).items():
        df = df.withColumnRenamed(src, dst)
    target.create()
    return quality.write_checked(target, df, widths=PROSPECT_WIDTHS)


def load_prospects_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Land the prospect list in its typed table; a failed check leaves the table as it was."""
    prospects = Warehouse(spark, folder).prospect_list
    target = StoredTable(spark, f"{run_database(spark, 'prospects_typed')}.prospects_typed", PROSPECT_TARGET, key=("id",))
    return quality.store_or_keep(target, lambda: load_typed(prospects, target))


# DuckDB: longest value per prospect column.
PROFILE_LENGTHS_SQL = """
SELECT CAST(max(length(rtrim(CAST(id AS VARCHAR)))) AS INT) AS id_length,
       CAST(max(length(rtrim(name))) AS INT) AS name_length,
       CAST(max(length(rtrim(address))) AS INT) AS address_length,
       CAST(max(length(rtrim(zip_code))) AS INT) AS zip_code_length,
       CAST(max(length(rtrim(phone))) AS INT) AS phone_length,
       CAST(max(length(rtrim(city))) AS INT) AS city_length,
       CAST(max(length(rtrim(country))) AS INT) AS country_length,
       CAST(max(length(rtrim(notes))) AS INT) AS notes_length,
       CAST(max(length(rtrim(CAST(sid AS VARCHAR)))) AS INT) AS sid_length,
       COUNT(*) AS row_count
FROM prospect_list
"""

_COLS = ("id", "name", "address", "zip_code", "phone", "city", "country", "notes", "sid")

# DuckDB: nulls per prospect column.
PROFILE_NULLS_SQL = "SELECT " + ", ".join(
    f"CAST(SUM(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {c}_null_count" for c in _COLS
) + " FROM prospect_list"

# DuckDB: per target column, nulls, too-long text and values that do not fit.
CHECK_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    + (f"CAST(COUNT(*) FILTER (WHERE length(rtrim({c})) > {PROSPECT_WIDTHS[c]}) AS BIGINT)"
       if c in PROSPECT_WIDTHS else "CAST(0 AS BIGINT)")
    + " AS too_long_rows, "
    + ("CAST(COUNT(*) FILTER (WHERE id IS NOT NULL AND TRY_CAST(id AS INTEGER) IS NULL) AS BIGINT)"
       if c == "id" else "CAST(0 AS BIGINT)")
    + " AS bad_type_rows FROM prospect_list"
    for c in _COLS
)

_PROBLEMS = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in _COLS]
    + [f"CASE WHEN length(rtrim({c})) > {w} THEN 'too_long:{c}' END" for c, w in PROSPECT_WIDTHS.items()]
    + ["CASE WHEN n > 1 THEN 'duplicate_id' END"]
)

# DuckDB: every prospect row with its broken rules.
QUARANTINE_PROSPECTS_SQL = f"""
WITH k AS (SELECT id AS kid, COUNT(*) AS n FROM prospect_list GROUP BY id),
     p AS (SELECT l.*, list_sort(list_distinct(list_filter([{_PROBLEMS}], lambda x: x IS NOT NULL))) AS problems
           FROM prospect_list l JOIN k ON l.id IS NOT DISTINCT FROM k.kid)
SELECT id, name, address, zip_code, phone, city, country, notes, sid, problems, len(problems) = 0 AS accepted
FROM p
"""

# DuckDB: the typed table after an all-or-nothing load.
LOAD_PROSPECTS_TYPED_SQL = f"""
WITH q AS ({QUARANTINE_PROSPECTS_SQL})
SELECT CAST(id AS INTEGER) AS id, name, address, zip_code, phone, city, country, notes, sid FROM q
WHERE NOT EXISTS (SELECT 1 FROM q WHERE NOT accepted OR TRY_CAST(id AS INTEGER) IS NULL)
"""

# DuckDB: repaired prospects that fit the typed target.
CLEAN_PROSPECTS_SQL = r"""
WITH t AS (SELECT id, trim(name, ' ') AS name, trim(address, ' ') AS address, trim(zip_code, ' ') AS z, trim(phone, ' ') AS p,
                  regexp_replace(phone, '[^0-9]', '', 'g') AS d, trim(city, ' ') AS city, trim(country, ' ') AS country,
                  trim(notes, ' ') AS notes, sid FROM prospect_list),
c AS (SELECT DISTINCT id, name, address, CASE WHEN regexp_full_match(z, '[0-9]{5}-[0-9]{4}') THEN z[:5] ELSE z END AS zip_code,
             CASE WHEN regexp_full_match(d, '1?[0-9]{10}') THEN d[-10:-8] || '-' || d[-7:-5] || '-' || d[-4:] ELSE p END AS phone,
             city, country, notes, sid FROM t)
SELECT * REPLACE (CAST(id AS INT) AS id) FROM (SELECT * FROM c QUALIFY COUNT(*) OVER (PARTITION BY id) = 1)
WHERE TRY_CAST(id AS INT) IS NOT NULL AND length(name) <= 50 AND length(address) <= 100 AND length(zip_code) <= 5
  AND length(phone) <= 12 AND length(city) <= 40 AND length(country) <= 60 AND length(notes) <= 10 AND sid IS NOT NULL
"""
