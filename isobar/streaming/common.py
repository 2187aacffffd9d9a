"""Stream sources, runners and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder)
    rather than in executor memory: dedup and open windows grow with the data."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def table_pattern(root: str, name: str) -> str:
    """Path pattern of a table stored as ``<root>/<name>.parquet`` (file or folder).

    The file stream source watches folders; a glob lets it follow a single file too.
    """
    return f"{root.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, pattern: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_partition_writer(sink: str, build: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``build(batch)`` under ``sink/batch_id=<id>``.

    Overwriting its own batch folder makes a retried batch replace, not repeat, its
    output: exactly-once per batch id.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        build(df).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def latest_updates(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Read an update-mode sink written by ``batch_partition_writer``: per key, the row
    from the newest batch (update mode emits a key's full new value each time it changes)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(full).parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(*schema.fieldNames())


def read_partials(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(sink).select(*schema.fieldNames())
