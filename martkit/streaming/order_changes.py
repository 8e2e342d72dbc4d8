"""A current-orders table kept up to date from a stream of order header changes.

Each micro-batch is merged into the stored current-orders table with the same
latest-version merge the batch jobs use: per order the row with the greatest
``last_edited_when`` wins, so a late, older version never replaces a newer one and
a repeated row changes nothing. A merge writes only the batch's newer rows. Because a merge is idempotent, a micro-batch replayed after a stop
(Structured Streaming re-runs the last uncommitted batch from its checkpoint)
leaves the table as one uninterrupted run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martkit.plans.orders import current_orders_table
from martkit.sources.tables import schema_of


def start(spark: SparkSession, source: str, table_name: str, checkpoint: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from header change files landing in ``source``."""
    reader = spark.readStream.schema(schema_of("order_headers"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    changes = reader.parquet(source)
    table = current_orders_table(spark, table_name)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current(spark: SparkSession, table_name: str) -> DataFrame:
    """The current-orders table as last committed."""
    return current_orders_table(spark, table_name).read()


def run_to_end(spark: SparkSession, source: str, table_name: str, checkpoint: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Process every change file now in ``source`` (resuming from the checkpoint); return the table."""
    query = start(spark, source, table_name, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current(spark, table_name)
