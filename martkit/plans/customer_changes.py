"""Maintain the versioned customer dimension from batches of changes, late ones included.

Changes that open no version are kept too, in a table of their own: a late change between two
equal ones makes the second of them count after all. So the dimension depends on the set of
changes alone, not on their batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import sentinel
from martkit.operators.changes import assign_keys
from martkit.sources.store import StoredTable, stage

# The attributes whose change opens a version.
ATTRIBUTES = ("customer", "bill_to_customer", "category", "buying_group", "primary_contact", "postal_code", "city_id")

CHANGE_SCHEMA = (
    "customer_id BIGINT, customer STRING, bill_to_customer STRING, category STRING, buying_group STRING, "
    "primary_contact STRING, postal_code STRING, city_id INT, valid_from TIMESTAMP_NTZ"
)
DIMENSION_SCHEMA = f"customer_key BIGINT, {CHANGE_SCHEMA}, valid_to TIMESTAMP_NTZ"


def opened_versions(changes: DataFrame) -> DataFrame:
    """The versions that a set of changes (unique by customer and start) opens, each closed by the next."""
    order = Window.partitionBy("customer_id").orderBy("valid_from")
    own = F.struct(*ATTRIBUTES)
    real = changes.withColumn("__before", F.lag(own).over(order)).where(~own.eqNullSafe(F.col("__before"))).drop("__before")
    return real.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(order), sentinel()))


def same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]):
    """Null-safe equality of the columns of two tables."""
    return [left[c].eqNullSafe(right[c]) for c in columns]


class CustomerDimension:
    """The stored dimension and the changes it was made from, in one database."""

    KEY = ("customer_id", "valid_from")

    def __init__(self, spark: SparkSession, database: str):
        self.changes = StoredTable(spark, f"{database}.customer_changes", CHANGE_SCHEMA, key=self.KEY).create()
        self.versions = StoredTable(spark, f"{database}.customer_versions", DIMENSION_SCHEMA, key=("customer_key",)).create()

    def apply(self, batch: DataFrame) -> DataFrame:
        """Apply a batch; changes already known by customer and start are passed over.

        Only customers with new changes get their versions anew, and versions that stay keep
        their keys. The dimension is committed before the changes, so a run that stops
        between the two is made good by applying the batch again.
        """
        known, stored = self.changes.read(), self.versions.read()
        batch = self.changes.align(batch).dropDuplicates(list(self.KEY))
        new = stage(batch.join(known, same(batch, known, self.KEY), "left_anti"))
        if new.isEmpty():
            return stored
        touched = new.select("customer_id").distinct()
        earlier = known.join(touched, same(known, touched, ("customer_id",)), "left_semi")
        versions = opened_versions(earlier.unionByName(new))
        keys = stored.select("customer_key", *self.KEY)
        keyed = stage(versions.join(keys, same(versions, keys, self.KEY), "left").select("customer_key", *[versions[c] for c in versions.columns]))
        top = stored.agg(F.max("customer_key")).first()[0] or 0
        opened = assign_keys(keyed.where("customer_key is null").drop("customer_key"), list(self.KEY), start=top + 1, name="customer_key")
        others = stored.join(touched, same(stored, touched, ("customer_id",)), "left_anti")
        result = self.versions.commit(others.unionByName(keyed.where("customer_key is not null")).unionByName(opened))
        self.changes.append(new)
        return result
