"""Readings compared with the places around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.plans.common import curated


def grouped_median(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Exact ``median`` and row count ``n`` of ``value`` per group; no group is held in memory.

    Equal values are counted before they are shuffled. The medians are the values at which
    the running count of a group passes its middle. Groups and values must not be NULL.
    """
    counted = df.groupBy(*groups, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    totals = counted.groupBy(*groups).agg(F.sum("_c").alias("n"))
    upto = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.withColumn("_upto", F.sum("_c").over(upto)).join(totals, groups)
    reached = lambda place: F.min(F.when(F.col("_upto") >= place, F.col("_v")))
    lower, upper = reached(F.floor((F.col("n") + 1) / 2)), reached(F.floor(F.col("n") / 2) + 1)
    return running.groupBy(*groups, "n").agg((lower / 2 + upper / 2).alias("median"))


def regional_outlier_check(spark: SparkSession, root: str) -> DataFrame:
    """Every curated temperature against the median of its one-degree cell at the same hour."""
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    readings = curated(spark, root).where(finite("temperatura_c") & finite("latitud") & finite("longitud")).select(
        "ciudad", "timestamp_hora", "temperatura_c", F.floor("latitud").alias("_lat"), F.floor("longitud").alias("_lon")
    )
    region = ["_lat", "_lon", "timestamp_hora"]
    around = grouped_median(readings, region, "temperatura_c")
    return readings.join(around, region).select(
        "ciudad", "timestamp_hora", "temperatura_c", F.col("n").alias("n_readings"), F.col("median").alias("region_median"),
        (F.col("temperatura_c") - F.col("median")).alias("difference"),
    )


# --- reference SQL (DuckDB dialect) -------------------------------------------------

REGIONAL_DIFFERENCES_SQL = """
WITH r AS (SELECT ciudad, timestamp_hora, temperatura_c, floor(latitud) AS y, floor(longitud) AS x FROM curated_weather
           WHERE isfinite(temperatura_c) AND isfinite(latitud) AND isfinite(longitud)),
     m AS (SELECT y, x, timestamp_hora, count(*) AS n_readings, median(temperatura_c) AS region_median FROM r GROUP BY ALL)
SELECT ciudad, timestamp_hora, temperatura_c, n_readings, region_median, temperatura_c - region_median AS difference
FROM r JOIN m USING (y, x, timestamp_hora)
"""
