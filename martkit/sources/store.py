"""Stored tables in Spark's catalog, and staged snapshots.

A stored table is an ordinary external table over Parquet files, which every job that shares the catalog finds
by its name. Its rows are replaced by writing them to a new folder and then pointing the table there: readers see the
old rows or the new ones, a write that fails leaves the table as it was, and a job may replace a table that it reads.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.session import shared_root


class ConstraintError(Exception):
    """A batch broke a declared rule, so nothing was written."""

    def __init__(self, message: str, violations: dict | None = None):
        super().__init__(message)
        self.violations = violations or {}


def stage(df: DataFrame, path: str | None = None, view: str | None = None) -> DataFrame:
    """Hold a result so later steps read one stable snapshot instead of the source.

    With ``path`` the snapshot is written as Parquet there and read back; without it,
    the plan is checkpointed to the session's checkpoint folder. Either way the
    lineage is cut, so a lost executor recomputes from the snapshot, not the source.
    """
    if path is None:
        shared_root(df.sparkSession)
        staged = df.checkpoint(eager=True)
    else:
        df.write.mode("errorifexists").parquet(path)
        staged = df.sparkSession.read.schema(df.schema).parquet(path)
    if view:
        staged.createOrReplaceTempView(view)
    return staged


def _as_schema(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(path: str) -> str:
    """A path as it stands between single quotes in SQL."""
    return path.replace("\\", "\\\\").replace("'", "\\'")


class StoredTable:
    """A table of the catalog, ``name`` being ``database.table``, with its declared schema and key.

    Files go to the database's folder. Those of replaced rows stay there until the warehouse's owner deletes them.
    They carry Bloom filters of the key columns, so looking up a key reads only the files that may hold it.
    """

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str | None = None, key: tuple[str, ...] = ()):
        self.spark = spark
        self.name = name
        self.schema = _as_schema(schema)
        self.key = tuple(key)

    def write(self, df: DataFrame, folder: str) -> None:
        """Write rows to a folder, with Bloom filters of the key columns."""
        writer = df.write.option("parquet.bloom.filter.adaptive.enabled", "true")
        for column in self.key:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(folder)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def new_folder(self) -> str:
        """A folder for rows that are not published yet."""
        database, table = self.name.split(".")
        return f"{self.spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"

    def publish(self, folder: str, schema: StructType) -> DataFrame:
        """Make the Parquet files in ``folder`` the table's rows, in one step; new columns are added to the table."""
        if not self.exists():
            self.spark.catalog.createTable(self.name, path=folder, source="parquet", schema=schema)
            return self.read()
        known = self.read().schema
        added = [f for f in schema if f.name not in known.fieldNames()]
        if [(f.name, f.dataType) for f in schema if f not in added] != [(f.name, f.dataType) for f in known]:
            raise ValueError(f"the rows' columns differ from those of {self.name}")
        if added:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{quoted(folder)}'")
        return self.read()

    def create(self) -> StoredTable:
        """Create the table empty with its declared types, unless it already exists."""
        if self.schema is None:
            raise ValueError("a declared schema is needed to create an empty table")
        if not self.exists():
            self.commit(self.spark.createDataFrame([], self.schema))
        return self

    def read(self) -> DataFrame:
        """The table's rows now; later changes of the table don't reach this DataFrame."""
        self.spark.catalog.refreshTable(self.name)  # another session may have changed it
        return self.spark.table(self.name)

    def align(self, df: DataFrame, by_position: bool = False) -> DataFrame:
        """``df`` cast to the declared schema, matching columns by name or by position."""
        if self.schema is None:
            return df
        if by_position:
            if len(df.columns) != len(self.schema):
                raise ValueError("column count differs from the table's")
            return df.select([F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, self.schema)])
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def commit(self, df: DataFrame) -> DataFrame:
        """Replace all rows by those of ``df``; returns the stored rows."""
        df, folder = self.align(df), self.new_folder()
        self.write(df, folder)
        return self.publish(folder, df.schema)

    def append(self, df: DataFrame, by_position: bool = False) -> DataFrame:
        """Add ``df``'s rows, whose columns match by name or, with ``by_position``, by place; returns all rows."""
        df = self.align(df, by_position)
        if not self.exists():
            return self.commit(df)
        df.select(*self.read().columns).write.insertInto(self.name)
        return self.read()

    def drop(self) -> None:
        """Take the table out of the catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def view(self, name: str) -> DataFrame:
        """Expose the current rows as a named temporary view."""
        df = self.read()
        df.createOrReplaceTempView(name)
        return df


class BatchTable(StoredTable):
    """A stored table that keeps its batches apart, each in partitions of its own under a number from 1.

    ``split_by`` also keeps the values of a column apart. A batch is written to a new folder, and then all its
    partitions are added to the table in one step, so readers never see a part of it.
    """

    NUMBER = "batch_number"

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str | None = None, split_by: str | None = None):
        super().__init__(spark, name, schema)
        self.split_by = split_by

    def numbers(self) -> list[int]:
        """The numbers of the batches that have rows or, without ``split_by``, of all."""
        if not self.exists():
            return []
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted({int(r[0].split("/")[0].split("=")[1]) for r in partitions})

    def create(self, schema: StructType | None = None) -> BatchTable:
        schema = schema or self.schema
        if not self.exists():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            partitions = ", ".join([self.NUMBER, *([self.split_by] if self.split_by else [])])
            self.spark.sql(f"CREATE TABLE {self.name} ({columns}, {self.NUMBER} INT) USING parquet "
                           f"PARTITIONED BY ({partitions}) LOCATION '{quoted(self.new_folder())}'")
        return self

    def add(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next batch; returns its rows as stored. Values of ``split_by`` must be whole numbers."""
        df, folder = self.align(df), quoted(self.new_folder())
        number = max(self.create(df.schema).numbers(), default=0) + 1
        own = f"{self.NUMBER}={number}"
        if self.split_by is None:
            df.write.parquet(folder)
            added = [f"PARTITION ({own}) LOCATION '{folder}'"]
        else:
            df.write.partitionBy(self.split_by).parquet(folder)
            values = self.spark.read.schema(df.schema).parquet(folder).select(self.split_by).distinct().collect()
            added = [f"PARTITION ({own}, {self.split_by}={v}) LOCATION '{folder}/{self.split_by}={v}'" for v, in values]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(added)}")
        return self.batch(number)

    def batch(self, number: int) -> DataFrame:
        """The rows of one batch; only its files are read."""
        return self.read().where(F.col(self.NUMBER) == number).drop(self.NUMBER)


def stored_tables(spark: SparkSession, database: str) -> dict[str, list[str]]:
    """Every table of a database with the folders of the files that hold its rows now; empty ones are left out."""
    found = {}
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            files = spark.table(f"{database}.{table.name}").inputFiles()
            found[table.name] = sorted({unquote(f.rsplit("/", 1)[0]) for f in files})
    return {name: folders for name, folders in found.items() if folders}
