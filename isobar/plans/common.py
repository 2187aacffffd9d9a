"""Helpers shared by the weather jobs: table access, curation steps and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.bands import temperature_band
from isobar.functions.timeops import clock
from isobar.operators.dedup import latest_per_key
from isobar.session import configure, load_table, run_folder
from isobar.sinks.tables import balanced, partition_filter


# Rows of the weather tables take about 25 times their size in files once they are in memory,
# so tasks read small pieces; what they sort or count then fits, however large the table is.
PIECE = "8m"


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", PIECE)


def raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings table, columns in declared order."""
    _prepare(spark)
    return load_table(spark, root, "raw_weather", W.RAW_SCHEMA).select(*W.RAW_COLUMNS)


def curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated table, columns in declared order."""
    _prepare(spark)
    return load_table(spark, root, "curated_weather").select(*W.CURATED_COLUMNS)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any table of the tables folder, as stored."""
    _prepare(spark)
    return load_table(spark, root, name)


def labelled(df: DataFrame) -> DataFrame:
    """Add ``categoria_temperatura`` from ``temperatura_c``."""
    return df.withColumn("categoria_temperatura", temperature_band("temperatura_c"))


def curate(readings: DataFrame, as_of) -> DataFrame:
    """Newest version per reading key, stamped with the run clock and labelled.

    The curated table's row builder: ``latest_per_key`` on (ciudad, timestamp_hora)
    by ``cargado_en_utc`` (NULL last), then ``transformado_en`` and the band.
    """
    newest = latest_per_key(readings.select(*W.RAW_COLUMNS), W.KEY, W.VERSION)
    return newest.select(
        *W.RAW_COLUMNS,
        clock(as_of).alias("transformado_en"),
        temperature_band("temperatura_c").alias("categoria_temperatura"),
    )


def import_days(df: DataFrame, path: str, days) -> DataFrame:
    """Copy the given days of a table to a partitioned folder, for a job to change there.

    Returns the rows of all other days, read where they lie.
    """
    chosen = F.coalesce(partition_filter(W.DAY, days), F.lit(False))
    balanced(df.where(chosen), W.DAY).write.partitionBy(W.DAY).parquet(path)
    return df.where(~chosen)


def gathered(df: DataFrame) -> DataFrame:
    """Bring the versions of each reading together, with the days one after another.

    This one shuffle serves steps that work per reading as well as a write by day, which
    then finds each day in few tasks.
    """
    return df.repartitionByRange(W.HOUR, W.CITY)


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh working folder for one run of ``job`` under the shared root."""
    _prepare(spark)
    return run_folder(spark, job)
