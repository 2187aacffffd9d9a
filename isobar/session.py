"""Session setup, table loading and the per-run working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Text stamps are UTC and the time functions assume a
# UTC session; AQE coalesces small shuffles, splits skewed join partitions and honours
# the rebalance hint of partitioned writes. Partition overwrite modes are passed on each
# writer instead of being set for the whole session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table of a tables folder, optionally under a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, taken from ``spark.checkpoint.dir``.

    Jobs write their staged and output tables below it, so that an executor lost in
    the middle of a job finds its inputs again. There is deliberately no fallback to a
    machine-local folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/isobar/{job}/run-{uuid.uuid4().hex[:12]}"
