"""Session helpers: where jobs write, and the settings they expect."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are written for (adaptive execution, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged and stored data: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor and the
    driver can reach (HDFS, S3, ...). Only a local-mode session without that setting
    falls back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, name: str) -> str:
    """A new database for one run of one job, with its files under the shared root."""
    folder = run_folder(spark, name)
    database = folder.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    return database


#: Rows that one task of a range repartition sorts, on average, at most.
TASK_ROWS = 1_000_000


def task_count(df: DataFrame, minimum: int = 1) -> int:
    """Tasks for a range repartition of ``df``: as many as ``df`` has partitions, and more where those hold many rows.

    A scan's partitions are file splits of at most ``spark.sql.files.maxPartitionBytes``. Well compressed files have
    many millions of rows in one split, too many to sort in one task, so rows are counted too; for a stored table
    that reads only the files' footers. A small table is not scattered over many tiny files.
    """
    return max(minimum, df.rdd.getNumPartitions(), -(-df.count() // TASK_ROWS))
