"""Source systems the warehouse extracts from: a JDBC database or a folder of files.

Both kinds expose the same two reads:

- ``table(name, schema)``: a relation whose filters and column selection Catalyst
  pushes to the source (``PushedFilters`` / ``ReadSchema`` in the plan), so an
  extract with a date bound never pulls the whole table.
- ``query(sql)``: a pass-through query in the source's own dialect, for work that
  must happen at the source, such as a row limit or a join the source already holds.

JDBC reads can be split across executors on a numeric column
(``partition_column`` with bounds); one connection is opened per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.tables import SCHEMAS, schema_of


@dataclass(frozen=True)
class JdbcSource:
    """A remote database reached through Spark's JDBC data source."""

    url: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None

    def _reader(self, spark: SparkSession):
        reader = spark.read.format("jdbc").option("url", self.url).option("preferTimestampNTZ", "true")
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def table(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self._reader(spark).option("dbtable", name)
        if self.partition_column:
            reader = (reader.option("partitionColumn", self.partition_column)
                      .option("lowerBound", self.lower_bound).option("upperBound", self.upper_bound)
                      .option("numPartitions", self.num_partitions or 8))
        if schema is not None:
            reader = reader.option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                             for f in schema))
        return reader.load()

    def parts(self, spark: SparkSession, name: str, conditions: list[str], schema: StructType | None = None) -> DataFrame:
        """The rows of each condition, read by a task and a connection of its own."""
        properties = {"preferTimestampNTZ": "true"} | {k: str(v) for k, v in self.properties.items()}
        if schema is not None:
            properties["customSchema"] = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        return spark.read.jdbc(self.url, name, predicates=conditions, properties=properties)

    def query(self, spark: SparkSession, sql: str, tables: dict[str, str] | None = None) -> DataFrame:
        """Run ``sql`` at the source; ``{name}`` placeholders become the table names given."""
        text = sql.format(**(tables or {}))
        return self._reader(spark).option("query", text).load()


@dataclass(frozen=True)
class FileSource:
    """A folder of Parquet tables, one ``<name>.parquet`` per table; its dialect is Spark SQL."""

    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.{self.file_format}"

    def table(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        if schema is None and name in SCHEMAS:
            schema = schema_of(name)
        reader = spark.read.format(self.file_format)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def parts(self, spark: SparkSession, name: str, conditions: list[str], schema: StructType | None = None) -> DataFrame:
        """The rows of all conditions; files are read in parallel without being told where to cut."""
        return self.table(spark, name, schema).where(" OR ".join(f"({c})" for c in conditions))

    def query(self, spark: SparkSession, sql: str, tables: dict[str, str] | None = None) -> DataFrame:
        """Run Spark SQL where ``{name}`` placeholders name this folder's tables."""
        refs = {alias: f"{self.file_format}.`{self.path(name)}`" for alias, name in (tables or {}).items()}
        return spark.sql(sql.format(**refs))


Source = JdbcSource | FileSource
