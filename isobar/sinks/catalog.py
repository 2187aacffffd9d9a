"""Catalog-managed tables: create the database and a partitioned Parquet table if they
are missing, and append to it through the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def ensure_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_by: str | None, location: str | None = None
) -> None:
    """Create a Parquet table with the declared schema if it does not exist yet.

    An existing table is left as it is (only its existence is checked); partitions
    already present at ``location`` are registered.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts}{where}")
    if partition_by:
        if location:  # appending nothing makes a missing folder and leaves an existing one as it is
            spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(location)
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows through the catalog, matching the table's column order."""
    spark = df.sparkSession
    order = spark.table(name).columns
    df.select(*order).write.insertInto(name)
    spark.sql(f"REFRESH TABLE {name}")
