"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import run_folder


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Collect the driver's garbage, upon which executors delete the files of shuffles that nothing refers to."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet to the shared checkpoint folder and read back, which ends its lineage.

    Executors keep a finished shuffle's files until the driver collects its garbage, so that is asked for here: the disk
    that a job of several steps needs is then that of its largest step, not of all together.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    drop_finished_shuffles(spark)  # the step before this one is let go for good by now
    df.write.parquet(folder)
    drop_finished_shuffles(spark)
    return spark.read.schema(df.schema).parquet(folder)


def saved_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """`df` written once as a table that grouping by `key` reads without a shuffle."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    table = folder.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", folder).saveAsTable(table)
    return spark.table(table)


def text_md5(column: Column) -> Column:
    """Names a whole text by its content; a null text has its own name."""
    return F.coalesce(F.md5(column), F.lit(""))
