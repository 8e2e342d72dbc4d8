"""A keyed table whose edits are stored beside it, resolved on reading and folded in now and then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from martkit.operators.changes import checked_batch, latest_versions
from martkit.sources.store import StoredTable, stage

#: Edits are folded in once they number more than one for so many rows.
ROWS_PER_EDIT = 4


class EditedTable:
    """Rows with one key column, and how late each was changed in ``version``.

    A merge, update, insert or delete appends its own rows to ``<name>_edits``, numbered by edit; deleted rows are
    marked there. Readers take each key's last edit instead of its stored row. Few edits are small enough to be
    broadcast, so reading then shuffles no stored rows. One writer at a time is assumed.
    """

    NUMBER, DELETED = "edit_number", "is_deleted"

    def __init__(self, spark: SparkSession, name: str, schema: StructType, key: str, version: str):
        self.key, self.version = key, version
        self.rows = StoredTable(spark, name, schema, (key,))
        marked = StructType([*schema.fields]).add(self.NUMBER, LongType()).add(self.DELETED, BooleanType())
        self.edits = StoredTable(spark, f"{name}_edits", marked)

    def create(self) -> EditedTable:
        self.rows.create()
        self.edits.create()
        return self

    def last_edits(self) -> DataFrame:
        """The last edit of every key that has any."""
        return latest_versions(self.edits.read(), self.key, self.NUMBER)

    def read(self) -> DataFrame:
        """The rows with all edits applied."""
        rows, edits = self.rows.read(), self.last_edits()
        untouched = rows.join(edits.select(F.col(self.key).alias("__key")), F.col(self.key).eqNullSafe(F.col("__key")), "left_anti")
        return untouched.unionByName(edits.where(~F.col(self.DELETED)).select(rows.columns))

    def _add(self, rows: DataFrame, deleted: bool = False) -> DataFrame:
        """Append an edit, fold if there are many, and return the table's rows."""
        last = self.edits.read().agg(F.max(self.NUMBER)).first()[0] or 0
        self.edits.append(rows.withColumns({self.NUMBER: F.lit(last + 1), self.DELETED: F.lit(deleted)}))
        if self.edits.read().count() * ROWS_PER_EDIT > self.rows.read().count():
            self.fold()
        return self.read()

    def fold(self) -> None:
        """Write the rows anew with all edits applied, and keep only the marks of deleted rows as edits.

        A run that stops between the two steps leaves edits that the rows already have, which changes nothing.
        """
        deleted = self.last_edits().where(self.DELETED)
        self.rows.commit(self.read())
        self.edits.commit(deleted)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Take over each key's greatest version, if it is greater than the one the table has or had.

        So a batch may come late, in any order or twice: what the table knows already isn't written again.
        """
        self.create()
        batch = latest_versions(self.rows.align(batch), self.key, self.version)
        edits = self.edits.read()
        if self.rows.read().isEmpty() and edits.isEmpty():
            return self.rows.commit(batch)
        batch = stage(batch)
        known = self.rows.read().select(self.key, self.version).unionByName(edits.select(self.key, self.version))
        known = known.select(F.col(self.key).alias("__key"), F.col(self.version).alias("__version"))
        same = F.col(self.key).eqNullSafe(F.col("__key"))
        known = known.join(batch.select(self.key), same, "left_semi").groupBy("__key").agg(F.max("__version").alias("__version"))
        newer = batch.join(known, same & ~F.coalesce(F.col(self.version) > F.col("__version"), F.lit(False)), "left_anti")
        return self._add(newer)

    def insert(self, batch: DataFrame, stamps: dict[str, Column]) -> DataFrame:
        """Add new rows, stamped; a key that is known or repeats in the batch raises ``ConstraintError``."""
        return self._add(checked_batch(self.read(), batch, [self.key], stamps))

    def update(self, where: Column, values: dict[str, Column]) -> DataFrame:
        """Set columns of the rows that ``where`` selects; rows that have these values already aren't written again."""
        chosen = self.read().where(where)
        changed = F.lit(False)
        for name, value in values.items():
            changed = changed | ~F.col(name).eqNullSafe(value.cast(chosen.schema[name].dataType))
        kinds = {name: value.cast(chosen.schema[name].dataType) for name, value in values.items()}
        return self._add(chosen.where(changed).withColumns(kinds))

    def delete(self, where: Column) -> DataFrame:
        """Remove the rows that ``where`` selects."""
        return self._add(self.read().where(where), deleted=True)
