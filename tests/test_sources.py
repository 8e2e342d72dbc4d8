"""Source readers: the options a JDBC read is built with, and file-source queries."""

from __future__ import annotations

import pytest

from warehouse import data_dir
from martkit.sources.remote import FileSource, JdbcSource
from martkit.sources.tables import schema_of


class RecordingReader:
    """Stands in for Spark's reader and remembers the options a source sets."""

    def __init__(self):
        self.options = {}
        self.fmt = None

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self


class FakeSpark:
    def __init__(self):
        self.reader = RecordingReader()

    @property
    def read(self):
        return self.reader


@pytest.mark.usefixtures("spark")
def test_jdbc_table_read_is_partitioned_and_typed():
    # Made-up connection details for the test; no database is contacted.
    src = JdbcSource("jdbc:postgresql://db.example/sales", {"user": "reader"}, partition_column="order_id",
                     lower_bound=1, upper_bound=1000, num_partitions=4)
    spark = FakeSpark()
    src.table(spark, "sales.orders", schema_of("prospect_list"))
    opts = spark.reader.options
    assert spark.reader.fmt == "jdbc"
    assert opts["dbtable"] == "sales.orders" and opts["user"] == "reader"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "order_id", 1, 1000, 4)
    assert opts["preferTimestampNTZ"] == "true"
    assert opts["customSchema"].startswith("id bigint, name string,") and "sid smallint" in opts["customSchema"]


def test_jdbc_query_is_passed_through_with_table_names():
    spark = FakeSpark()
    JdbcSource("jdbc:postgresql://db.example/sales").query(
        spark, "SELECT * FROM {prospects} FETCH FIRST 25 ROWS ONLY", {"prospects": "partner.customers"})
    assert spark.reader.options["query"] == "SELECT * FROM partner.customers FETCH FIRST 25 ROWS ONLY"
    assert "dbtable" not in spark.reader.options


def test_file_source_reads_with_the_declared_schema(spark):
    df = FileSource(data_dir("sf0.001")).table(spark, "prospect_list")
    assert df.schema == schema_of("prospect_list")
    assert df.count() > 0
