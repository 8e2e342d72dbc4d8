"""Row changes on immutable Parquet tables: latest versions, inserts, updates, deletes, keys.

Parquet tables cannot be changed in place, so every change here is a bulk
transform whose result the caller writes as a new version of the table
(``StoredTable.commit``); the version being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.quality import check_primary_key
from martkit.session import task_count
from martkit.sources.store import ConstraintError, stage


def latest_versions(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value.

    Rows tied on (key, order_by) must be copies of each other, so which copy is
    kept does not matter. The rank filter is planned as a window group limit, which
    Spark also applies before the shuffle, so a key with many versions sends at most
    one row per map task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def checked_batch(current: DataFrame, batch: DataFrame, key: Sequence[str],
                  stamps: Mapping[str, Column] | None = None) -> DataFrame:
    """A batch of new rows, stamped and typed like ``current``, after checking its keys.

    ``stamps`` sets columns on every batch row (an edit stamp, for instance). A key
    repeated in the batch or already present raises ``ConstraintError``. The batch
    is staged, so the rows checked are the rows the caller writes.
    """
    for name, value in (stamps or {}).items():
        batch = batch.withColumn(name, value)
    batch = stage(batch.select(*[F.col(c).cast(current.schema[c].dataType) for c in current.columns]))
    clashes = check_primary_key(batch, key, existing=current.select(*key)).limit(20).collect()
    if clashes:
        raise ConstraintError(f"batch rejected: {len(clashes)}+ conflicting keys",
                              {"conflicting_keys": [tuple(r[k] for k in key) for r in clashes]})
    return batch


def insert_rows(current: DataFrame, batch: DataFrame, key: Sequence[str],
                stamps: Mapping[str, Column] | None = None) -> DataFrame:
    """The current rows plus a checked batch (see ``checked_batch``)."""
    return current.unionByName(checked_batch(current, batch, key, stamps))


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column | None = None) -> DataFrame:
    """Set columns on rows that match ``predicate`` (all rows when None), in one projection.

    Assignments may read the old values; rows where the predicate is false or
    unknown keep theirs.
    """
    hit = F.lit(True) if predicate is None else F.coalesce(predicate, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c) for c in df.columns
    ])


def update_keys(df: DataFrame, key: str, ids: Iterable | DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows whose key is in ``ids`` (a list, or a one-column DataFrame).

    A literal list becomes an ``IN`` test evaluated in the scan's projection; a
    DataFrame of ids is matched by a left join with a match flag, so any number of
    ids works without collecting them.
    """
    if isinstance(ids, DataFrame):
        marks = ids.select(F.col(ids.columns[0]).alias(key)).distinct().withColumn("__hit", F.lit(True))
        joined = df.join(marks, key, "left")
        return update_where(joined, assignments, F.col("__hit")).select(*df.columns)
    ids = list(ids)
    if not ids:
        return df
    return update_where(df, assignments, F.col(key).isin(ids))


def update_from(df: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str],
                check_keys: bool = True) -> DataFrame:
    """Set ``columns`` from the source row with the same key; unmatched rows keep theirs.

    A matched source null overwrites (a match flag, not the value, decides), and
    nothing is inserted. A key held by two source rows would make the result
    depend on which row wins, so ``check_keys`` raises ``ConstraintError`` for it.
    """
    keys, columns = list(keys), list(columns)
    if check_keys and check_primary_key(source, keys).limit(1).count():
        raise ConstraintError("update source repeats a key")
    src = source.select(*keys, *[F.col(c).alias(f"__src_{c}") for c in columns], F.lit(True).alias("__matched"))
    joined = df.join(src, keys, "left")
    return joined.select(*[
        F.when(F.col("__matched"), F.col(f"__src_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in columns else F.col(c) for c in df.columns
    ])


def add_columns(df: DataFrame, fields: Mapping) -> DataFrame:
    """Add nullable columns (name to type) that existing rows hold as null; present ones are kept."""
    for name, dtype in fields.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is not true; unknown keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def assign_keys(df: DataFrame, order_by: Sequence[str], start: int = 1, step: int = 1,
                name: str = "key", partitions: int | None = None) -> DataFrame:
    """Dense increasing surrogate keys in ``order_by`` order, as an identity column gives.

    No global window: the rows are range-partitioned on the (unique) ordering key,
    sorted inside each partition and snapshotted, so every later read sees the same
    partitions. Each row's key is its partition's offset (the row counts of earlier
    partitions, a table of one row per partition) plus its position in the
    partition. The result depends only on the ordering, so reruns give the same keys.
    """
    n = partitions or task_count(df)
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    part = F.spark_partition_id().cast("long")
    positioned = stage(ordered.withColumn("__part", part).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)))
    sizes = positioned.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part",
        F.coalesce(F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"),
    )
    keyed = positioned.join(F.broadcast(offsets), "__part")
    return keyed.select(
        (F.lit(start) + F.lit(step) * (F.col("__offset") + F.col("__pos"))).cast("long").alias(name),
        *df.columns,
    )
