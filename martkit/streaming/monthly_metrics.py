"""Monthly order metrics kept current while fact rows arrive as a stream.

Distinct customers per month do not add up across batches, so results are kept one
level finer: per (year, month, customer) the additive partials (rows, sums, counts).
Each micro-batch is aggregated on its own and written under its batch id, overwriting
on replay, so a restart that re-runs a batch changes nothing. A month's metrics are the
partials of all batches, summed, with the customers counted. The stream itself keeps no
state, so it neither grows with history nor needs a watermark: late rows for old months
are summed like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.plans.summaries import MONTH_KEY, finish_monthly, monthly_partial_columns
from martkit.sources.store import StoredTable
from martkit.sources.tables import schema_of

# The additive partial columns summed across batches and customers of a month.
PARTIALS = ("rows", "pick_days_sum", "picked_rows", "quantity_sum", "unit_price_sum", "unit_price_rows",
            "description_length_sum")


def start(spark: SparkSession, source: str, calendar: DataFrame, state: str, checkpoint: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the Parquet fact files landing in ``source``."""
    reader = spark.readStream.schema(schema_of("order_fact"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fact = reader.parquet(source)
    cal = calendar.select("calendar_date", *MONTH_KEY)
    joined = fact.join(cal, fact["order_date"] == cal["calendar_date"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy(*MONTH_KEY, "customer_key").agg(*monthly_partial_columns())
        partials.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    writer = joined.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def customer_partials(spark: SparkSession, state: str, snapshot: str | None = None) -> DataFrame:
    """The partials of every (month, customer) over all batches, with the last batch that added to them.

    With a ``snapshot`` table (written by ``compact``) only the batch folders after
    the snapshot's batch are read; the filter is on the ``batch_id`` partition
    column, so earlier folders are pruned before any file is opened.
    """
    key = [*MONTH_KEY, "customer_key"]
    rows = spark.read.parquet(state).select(*key, *PARTIALS, "batch_id")
    if snapshot is not None:
        table = StoredTable(spark, snapshot)
        if table.exists():
            base = table.read()
            as_of = base.agg(F.max("batch_id")).first()[0]
            if as_of is not None:
                rows = rows.where(F.col("batch_id") > F.lit(as_of))
            rows = base.select(*rows.columns).unionByName(rows)
    sums = [F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in PARTIALS]
    return rows.groupBy(*key).agg(*sums, F.max("batch_id").alias("batch_id"))


def compact(spark: SparkSession, state: str, snapshot: str) -> DataFrame:
    """Store the summed partials as a new snapshot version, so later reads skip older batches.

    Run it while the stream is stopped (``run_to_end`` does so after the query
    ends), so no batch at or before the snapshot can still be replayed.
    """
    return StoredTable(spark, snapshot).commit(customer_partials(spark, state, snapshot))


def current(spark: SparkSession, state: str, snapshot: str | None = None) -> DataFrame:
    """The monthly metrics from the partials of every (month, customer) written so far."""
    monthly = customer_partials(spark, state, snapshot).groupBy(*MONTH_KEY).agg(
        *[F.sum(c).alias(c) for c in PARTIALS], F.count("customer_key").alias("distinct_customers"))
    return finish_monthly(monthly)


def run_to_end(spark: SparkSession, source: str, calendar: DataFrame, state: str, checkpoint: str,
               files_per_batch: int | None = None, snapshot: str | None = None) -> DataFrame:
    """Process every file now in ``source`` (resuming from the checkpoint) and return the metrics.

    With ``snapshot`` the run ends by compacting the partials into it.
    """
    query = start(spark, source, calendar, state, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if snapshot is not None:
        compact(spark, state, snapshot)
    return current(spark, state, snapshot)
