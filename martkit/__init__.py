"""martkit: dimensional-warehouse jobs expressed as Spark DataFrame plans.

The package extracts order data from a source system, profiles and validates it,
queries the order fact and its versioned dimensions, compares periods, stores and
backfills summary metrics, and lays large tables out as compressed, ordered and
partitioned Parquet so that queries read less.

Layout:

- ``functions``: column expressions shared by every job (exact averages, lengths,
  percent drift, the end-of-time sentinel).
- ``sources``: table schemas and readers, remote extracts, staged snapshots and
  versioned stored tables.
- ``operators``: DataFrame-in, DataFrame-out building blocks (filters, joins,
  aggregates, row changes, checks, dimensions, layouts, partitions).
- ``plans``: the warehouse jobs, each a function of ``(spark, folder)`` that reads
  the tables in ``folder`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the metric refresh and the
  current-orders table.
"""

__version__ = "0.1.0"
