"""Weather at the place and time of something else: business events, and places without readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.geo import valid_coordinates
from isobar.operators.nearest import nearest_in_group
from isobar.plans.common import curated, table

NEAREST_READINGS_SQL = """
WITH p AS (SELECT city, lat, lon FROM locations
           WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT isnan(lat) AND NOT isnan(lon)),
     h AS (SELECT DISTINCT timestamp_hora FROM curated_weather),
     r AS (SELECT ciudad, timestamp_hora, lat, lon, min(temperatura_c) AS temperatura_c FROM curated_weather JOIN p ON ciudad = city
           WHERE temperatura_c IS NOT NULL AND NOT isnan(temperatura_c) GROUP BY ALL),
     m AS (SELECT * FROM p, h WHERE NOT EXISTS (FROM r WHERE r.ciudad = p.city AND r.timestamp_hora = h.timestamp_hora)),
     d AS (SELECT m.city, m.timestamp_hora, r.ciudad AS source_city, r.temperatura_c,
                  2 * 6371.0 * asin(sqrt(least(1, sin(radians(r.lat - m.lat) / 2) ** 2
                      + cos(radians(m.lat)) * cos(radians(r.lat)) * sin(radians(r.lon - m.lon) / 2) ** 2))) AS distance_km
           FROM m LEFT JOIN r ON m.timestamp_hora = r.timestamp_hora),
     n AS (SELECT *, min(distance_km) OVER (PARTITION BY city, timestamp_hora) AS least FROM d)
SELECT city, timestamp_hora, source_city, distance_km, temperatura_c FROM n
WHERE least IS NULL OR distance_km < least + 1e-6
QUALIFY row_number() OVER (PARTITION BY city, timestamp_hora ORDER BY source_city) = 1
"""


def with_last_reading(events: DataFrame, readings: DataFrame, columns: list[str], tz: str = W.TIMEZONE) -> DataFrame:
    """Each event with the newest reading of its place that is not after it.

    ``events`` has ``ciudad`` and ``happened_at``; either may be NULL, which finds nothing.
    Adds ``timestamp_hora`` and ``columns`` of the reading, NULL where there is none.

    Events and readings are cut into local days. A reading of the event's own day is found
    in one ordered pass over place and day; otherwise the last reading of the latest earlier
    day counts, one row per place and day. So no place is gathered into one task.
    """
    moment = F.date_format(F.from_utc_timestamp("happened_at", tz), "yyyy-MM-dd'T'HH:mm")
    found = F.struct(W.HOUR, *columns)
    asked = events.select("*", moment.alias("_at"), F.lit(None).cast(readings.select(found.alias("r")).schema["r"].dataType).alias("_found"), F.lit(1).alias("_asks"))
    known = readings.select(W.CITY, F.col(W.HOUR).alias("_at"), found.alias("_found"), F.lit(0).alias("_asks"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_day", F.substring("_at", 1, 10))

    last = known.groupBy(W.CITY, F.substring("_at", 1, 10).alias("_day")).agg(F.max_by("_found", "_at").alias("_last"))
    days = last.unionByName(asked.select(W.CITY, F.substring("_at", 1, 10).alias("_day")).distinct(), allowMissingColumns=True)
    days = days.groupBy(W.CITY, "_day").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(W.CITY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col(W.CITY).alias("_c"), F.col("_day").alias("_d"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    upto = Window.partitionBy(W.CITY, "_day").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_within", F.last("_found", ignorenulls=True).over(upto)).where("_asks = 1")
    joined = within.join(carried, (F.col(W.CITY) == F.col("_c")) & (F.col("_day") == F.col("_d")), "left")
    reading = F.when(F.col(W.CITY).isNotNull() & F.col("_at").isNotNull(), F.coalesce("_within", "_carried"))
    return joined.withColumn("_r", reading).select(*events.columns, *[F.col(f"_r.{c}").alias(c) for c in (W.HOUR, *columns)])


def fill_from_nearest(places: DataFrame, readings: DataFrame) -> DataFrame:
    """For every hour a place lacks, the temperature of the nearest place that has one.

    ``places`` has ``city``, ``lat`` and ``lon``, one row each; those with unusable coordinates
    take no part. ``readings`` has ``ciudad``, ``timestamp_hora`` and ``temperatura_c``; a NULL or
    NaN temperature counts as lacking. Every hour that any reading names is expected of every
    place. Source, distance and temperature are NULL when no place has the hour.

    Lacking hours are found by comparing each day's list of hours with the place's own list,
    so the grid of places and days is built, not that of places and hours.
    """
    places = places.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("city", "lat", "lon")
    day, hours = F.substring(W.HOUR, 1, 10).alias("day"), F.collect_set(W.HOUR)
    known = readings.where("temperatura_c IS NOT NULL AND NOT isnan(temperatura_c)")
    known = known.select(F.col(W.CITY).alias("city"), W.HOUR, "temperatura_c")
    own = known.groupBy("city", day).agg(hours.alias("own"))
    expected = readings.where(F.col(W.HOUR).isNotNull()).groupBy(day).agg(hours.alias("hours"))
    lacking = F.array_except("hours", F.coalesce("own", F.array().cast("array<string>")))
    asked = places.crossJoin(expected).join(own, ["city", "day"], "left").select("city", "lat", "lon", F.explode(lacking).alias(W.HOUR))
    found = nearest_in_group(asked, known.join(places, "city"), W.HOUR, "city", "temperatura_c")
    return found.select("city", W.HOUR, F.col("source").alias("source_city"), "distance_km", "temperatura_c")


def nearest_place_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in temperatures for the hours that listed places lack in the curated table."""
    return fill_from_nearest(table(spark, root, "locations"), curated(spark, root))
