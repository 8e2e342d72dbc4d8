"""Load validation, source profiling and constraint checks.

Every check is a single aggregate or a grouped count, so it runs as partial
aggregates on the executors and brings at most one row per rule (or one row per
repeated key) back to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from martkit.functions import count_when, percent_drift, text_length
from martkit.sources.store import ConstraintError, StoredTable

LOG = logging.getLogger("martkit")

# The six load control totals, in output order.
CONTROL_TOTALS = (
    "row_count", "picked_rows", "distinct_salespeople", "quantity_total",
    "total_excluding_tax", "rows_not_picked_same_day",
)


def control_total_columns(where: Column | None = None, suffix: str = "") -> list[Column]:
    """The six load control totals of the order fact, as aggregate columns.

    Conditional counts are sums, so over no rows they are null while the row count
    and the distinct count are 0. With ``where`` every total only sees matching
    rows, so totals of several days come from one pass.
    """
    def only(c: Column) -> Column:
        return c if where is None else F.when(where, c)

    picked = F.col("picked_date").isNotNull()
    same_day = F.col("picked_date").isNull() | (F.col("picked_date") != F.col("order_date"))
    return [
        F.count(only(F.lit(1))).alias(f"row_count{suffix}"),
        F.sum(only(F.when(picked, 1).otherwise(0))).cast("long").alias(f"picked_rows{suffix}"),
        F.count_distinct(only(F.col("salesperson_key"))).alias(f"distinct_salespeople{suffix}"),
        F.sum(only(F.col("quantity"))).cast("long").alias(f"quantity_total{suffix}"),
        F.sum(only(F.col("total_excluding_tax"))).cast(DecimalType(28, 2)).alias(f"total_excluding_tax{suffix}"),
        F.sum(only(F.when(same_day, 1).otherwise(0))).cast("long").alias(f"rows_not_picked_same_day{suffix}"),
    ]


def validate_day(fact: DataFrame, day: Column) -> DataFrame:
    """One row of control totals for the fact rows of one order date."""
    return fact.where(F.col("order_date") == day).agg(*control_total_columns())


def daily_control_totals(fact: DataFrame) -> DataFrame:
    """Control totals for every order date at once: one grouped pass over the fact."""
    return fact.groupBy("order_date").agg(*control_total_columns())


def drift_columns(cur: str = "c_", base: str = "b_") -> list[Column]:
    """Difference and percent difference of each control total, current against baseline."""
    out = []
    for m in CONTROL_TOTALS:
        c, b = F.col(f"{cur}{m}"), F.col(f"{base}{m}")
        delta = (c - b).cast(DecimalType(29, 2) if m == "total_excluding_tax" else "long")
        out.append(delta.alias(f"{m}_delta"))
        out.append(percent_drift(c, b).cast(DecimalType(38, 6)).alias(f"{m}_percent_delta"))
    return out


def validate_drift(fact: DataFrame, day: Column, baseline: Column) -> DataFrame:
    """One row comparing a day's control totals with a baseline day's, from one scan of both days."""
    both = fact.where(F.col("order_date").isin(day, baseline))
    totals = both.agg(*control_total_columns(F.col("order_date") == day),
                      *control_total_columns(F.col("order_date") == baseline, "_base"))
    renamed = totals.select(*[F.col(m).alias(f"c_{m}") for m in CONTROL_TOTALS],
                            *[F.col(f"{m}_base").alias(f"b_{m}") for m in CONTROL_TOTALS])
    return renamed.select(*drift_columns())


def daily_drift(fact: DataFrame, lag_days: int = 7) -> DataFrame:
    """Drift of every order date's control totals against the date ``lag_days`` earlier.

    The fact is aggregated once per order date. Each daily row is then emitted
    twice, as the current totals of its own date and as the baseline of the date
    ``lag_days`` later, and the two roles are gathered per date by one small
    grouping, so there is no self-join and a single scan of the fact. A baseline
    date without rows gets the totals of an empty day (counts 0, sums null).
    """
    daily = daily_control_totals(fact)
    totals = F.struct(*[F.col(m) for m in CONTROL_TOTALS])
    roles = daily.select(F.explode(F.array(
        F.struct(F.col("order_date").alias("d"), F.lit(True).alias("cur"), totals.alias("t")),
        F.struct(F.date_add("order_date", lag_days).alias("d"), F.lit(False).alias("cur"), totals.alias("t")),
    )).alias("r")).select("r.*")
    gathered = roles.groupBy(F.col("d").alias("order_date")).agg(
        F.max(F.when(F.col("cur"), F.col("t"))).alias("c"),
        F.max(F.when(~F.col("cur"), F.col("t"))).alias("b"),
    ).where(F.col("c").isNotNull())
    zero_when_absent = ("row_count", "distinct_salespeople")
    filled = gathered.select(
        "order_date",
        *[F.col(f"c.{m}").alias(f"c_{m}") for m in CONTROL_TOTALS],
        *[(F.coalesce(F.col(f"b.{m}"), F.lit(0).cast("long")) if m in zero_when_absent
           else F.col(f"b.{m}")).alias(f"b_{m}") for m in CONTROL_TOTALS],
    )
    return filled.select("order_date", *drift_columns())


def profile_lengths(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Longest value of each column written as text (trailing blanks ignored), and the row count."""
    columns = list(columns or df.columns)
    return df.agg(
        *[F.max(text_length(F.col(c))).cast("int").alias(f"{c}_length") for c in columns],
        F.count(F.lit(1)).alias("row_count"),
    )


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Number of nulls in each column; null for every column on an empty input."""
    columns = list(columns or df.columns)
    return df.agg(*[count_when(F.col(c).isNull()).cast("long").alias(f"{c}_null_count") for c in columns])


def _fits(col: Column, target: DataType) -> Column:
    """False for a non-null value that does not survive a cast to ``target``."""
    return col.isNull() | col.try_cast(target).isNotNull()


def check_columns(df: DataFrame, target: StructType, widths: Mapping[str, int],
                  required: Iterable[str] | None = None,
                  source_names: Mapping[str, str] | None = None) -> DataFrame:
    """Per target column: nulls in required columns, too-wide text, values of the wrong type.

    ``widths`` gives the character width of text columns; ``required`` names the
    columns that may not be null (all by default); ``source_names`` maps a target
    column to a differently named source column.
    """
    source_names = source_names or {}
    required = set(required if required is not None else target.fieldNames())
    aggs = []
    for field in target:
        src = F.col(source_names.get(field.name, field.name))
        width = widths.get(field.name)
        too_long = (count_when(src.isNotNull() & (text_length(src) > width)) if width
                    else F.lit(0))
        bad_type = (F.lit(0) if isinstance(field.dataType, StringType)
                    else count_when(~_fits(src, field.dataType)))
        nulls = count_when(src.isNull()) if field.name in required else F.lit(0)
        aggs.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.coalesce(nulls, F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(too_long, F.lit(0)).cast("long").alias("too_long_rows"),
            F.coalesce(bad_type, F.lit(0)).cast("long").alias("bad_type_rows"),
        ))
    return df.agg(F.array(*aggs).alias("r")).select(F.inline("r"))


def check_primary_key(batch: DataFrame, keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Key values repeated within the batch or already present in ``existing``.

    Null key parts are grouped like any value (null-safe), so a null key that
    repeats is reported.
    """
    keys = list(keys)
    counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
    if existing is None:
        return counts.where(F.col("batch_rows") > 1).withColumn("existing_rows", F.lit(0).cast("long"))
    # Only existing rows whose key is in the batch matter: a semi-join to the batch's
    # keys (usually small enough to broadcast) avoids grouping the whole table.
    wanted = counts.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    touched = existing.join(wanted, [existing[k].eqNullSafe(wanted[f"__k{i}"]) for i, k in enumerate(keys)],
                            "left_semi")
    held = touched.groupBy(*keys).agg(F.count(F.lit(1)).alias("existing_rows"))
    cond = [counts[k].eqNullSafe(held[k]) for k in keys]
    joined = counts.join(held, cond, "left").select(
        *[counts[k] for k in keys], "batch_rows",
        F.coalesce(held["existing_rows"], F.lit(0)).cast("long").alias("existing_rows"),
    )
    return joined.where((F.col("batch_rows") > 1) | (F.col("existing_rows") > 0))


def check_condition(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which the rule is false; a rule that evaluates to unknown passes."""
    return df.where(~F.coalesce(rule, F.lit(True)))


def violations(df: DataFrame, not_null: Iterable[str] = (), fits: StructType | None = None,
               widths: Mapping[str, int] | None = None, rules: Mapping[str, Column] | None = None) -> dict[str, Column]:
    """For each rule's name, whether a row of ``df`` breaks it."""
    found: dict[str, Column] = {f"null:{c}": F.col(c).isNull() for c in not_null}
    for field in fits or []:
        if field.dataType != df.schema[field.name].dataType:
            found[f"bad_type:{field.name}"] = ~_fits(F.col(field.name), field.dataType)
    for c, w in (widths or {}).items():
        found[f"too_long:{c}"] = text_length(F.col(c)) > w
    for name, rule in (rules or {}).items():
        found[f"rule:{name}"] = ~F.coalesce(rule, F.lit(True))
    return found


def write_checked(table: StoredTable, df: DataFrame, not_null: Iterable[str] | None = None,
                  widths: Mapping[str, int] | None = None, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Replace the table's rows by ``df``, unless these break the table's key, types or rules.

    The rows are written once, aside. Their rules are counted while they are written, and the key is checked on the
    files. Any violation raises ``ConstraintError`` and leaves the table as it was; otherwise the files become the table.
    """
    schema = table.schema or df.schema
    not_null = list(not_null if not_null is not None else [f.name for f in schema])
    broken = violations(df, not_null, schema, widths, rules)
    counts, folder = Observation(), table.new_folder()
    counted = df.observe(counts, *[F.count_if(c).alias(name) for name, c in broken.items()]) if broken else df
    table.write(counted.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]), folder)
    problems = {name: n for name, n in (counts.get if broken else {}).items() if n}
    if table.key:
        repeated = check_primary_key(df.sparkSession.read.schema(schema).parquet(folder), table.key).count()
        problems |= {"duplicate_key": repeated} if repeated else {}
    if problems:
        raise ConstraintError(f"batch rejected for {table.name}: {problems}", problems)
    return table.publish(folder, schema)


def store_or_keep(table: StoredTable, write) -> DataFrame:
    """Run a checked write; when a rule breaks, log it and return the table as it was."""
    try:
        return write()
    except ConstraintError as err:
        LOG.warning("%s", err)
        if table.schema is not None:
            table.create()
        return table.read()
