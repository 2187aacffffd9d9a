"""Location-list jobs: validation, request planning, near duplicates and regional clusters.

Proximity is found with a 3-D grid join: every place becomes a point on the sphere,
points are bucketed into cubes whose edge is the distance limit, and only points in
neighbouring cubes are compared. A chord is never longer than its arc, so every pair
within the limit shares or neighbours a cube, at the poles and across the date line
alike, and no place is compared with the whole list.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from isobar.functions.timeops import clock, first_instant, lookback_window
from isobar.operators.components import connected_components
from isobar.operators.islands import island_ids
from isobar.plans.common import new_run, raw, table
from isobar.sinks.tables import write_quarantine


def location_reasons(lat: Column, lon: Column) -> Column:
    """Why a place cannot be requested, first match wins; NULL when it can."""
    return (
        F.when(lat.isNull(), F.lit("missing_lat"))
        .when(lon.isNull(), F.lit("missing_lon"))
        .when(F.isnan(lat) | (lat < -90.0) | (lat > 90.0), F.lit("lat_out_of_range"))
        .when(F.isnan(lon) | (lon < -180.0) | (lon > 180.0), F.lit("lon_out_of_range"))
    )


def validate_locations(locations: DataFrame) -> DataFrame:
    reason = location_reasons(F.col("lat"), F.col("lon"))
    return locations.select("city", "lat", "lon", reason.isNull().alias("valid"), reason.alias("reason"))


def location_validation(spark: SparkSession, root: str) -> DataFrame:
    """Split the location list into plannable places and rejects; rejects are quarantined."""
    folder = new_run(spark, "location_validation")
    checked = validate_locations(table(spark, root, "locations"))
    write_quarantine(checked.where(~F.col("valid")), f"{folder}/location_quarantine")
    return checked


def plan_requests(
    locations: DataFrame,
    as_of=None,
    days_back: int = W.DAYS_BACK,
    variables=tuple(W.HOURLY_VARIABLES),
    tz: str = W.TIMEZONE,
    wind_speed_unit: str = W.WIND_SPEED_UNIT,
) -> DataFrame:
    """One forecast request per location: coordinates, variables, date window, zone, unit.

    The window is the UTC date of ``as_of`` and the ``days_back`` days before it.
    """
    start, end = lookback_window(clock(as_of), days_back)
    return _requests(locations, start, end, variables, tz, wind_speed_unit)


def _requests(locations: DataFrame, start: Column, end: Column, variables, tz: str, wind_speed_unit: str) -> DataFrame:
    hourly = F.array_join(F.array(*[F.lit(v) for v in variables]), ",")
    return locations.select(
        "city",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        hourly.alias("hourly"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(tz).alias("timezone"),
        F.lit(wind_speed_unit).alias("wind_speed_unit"),
    )


def request_plan(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK, days_back: int = W.DAYS_BACK) -> DataFrame:
    """The run's request list: one row per location, bad coordinates included."""
    return plan_requests(table(spark, root, "locations"), as_of, days_back)


def plan_backfill(places: DataFrame, readings: DataFrame, first_day: str, last_day: str, tz: str = W.TIMEZONE) -> DataFrame:
    """One request per place and run of consecutive days on which it lacks a local hour.

    ``places`` has ``city, lat, lon``. A day is complete with a reading for every hour label
    that exists on it in ``tz``; the hour that the clocks skip is not asked for.
    """
    hour, day = F.col(W.HOUR), F.substring(W.HOUR, 1, 10)
    exist = readings.where(hour.between(first_day, f"{last_day}T99") & first_instant(hour, tz).isNotNull())
    midnight = lambda date: F.unix_seconds(F.to_utc_timestamp(date.cast("timestamp"), tz))
    # 23 on the day of the skipped hour; the repeated hour has one label.
    labels = F.least(F.lit(24), (midnight(F.date_add("day", 1)) - midnight(F.col("day"))) / 3600)
    present = exist.groupBy(F.col(W.CITY).alias("city"), F.to_date(day).alias("day")).agg(F.count_distinct(hour).alias("n"))
    complete = present.where(F.col("n") == labels)
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    lacking = places.select("city", "lat", "lon", F.explode(days).alias("day")).join(complete, ["city", "day"], "left_anti")
    runs = island_ids(lacking, ["city"], F.unix_date("day")).groupBy("city", "lat", "lon", "__island").agg(
        F.min("day").cast("string").alias("start_date"), F.max("day").cast("string").alias("end_date")
    )
    return _requests(runs, F.col("start_date"), F.col("end_date"), W.HOURLY_VARIABLES, tz, W.WIND_SPEED_UNIT)


def backfill_request_plan(spark: SparkSession, root: str, first_day: str = "2024-03-01", last_day: str = "2024-03-31") -> DataFrame:
    """Requests that fill the days each place still lacks in the raw table."""
    return plan_backfill(valid_points(spark, root), raw(spark, root), first_day, last_day)


def _unit_xyz(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_KM)
    return [r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)]


def pairs_within(points: DataFrame, limit_km: float) -> DataFrame:
    """Unordered pairs (``city_a`` < ``city_b``) of points at most ``limit_km`` apart.

    ``points`` has ``city``, ``lat``, ``lon`` (valid coordinates). Candidates come from
    an equi-join on a 3-D grid cell: the left side is replicated into its 27
    neighbouring cells, the right side stays in its own.
    """
    x, y, z = _unit_xyz(F.col("lat"), F.col("lon"))
    size = F.lit(float(limit_km))
    cells = points.select(
        "city", "lat", "lon",
        F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"), F.floor(z / size).alias("cz"),
    )
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in itertools.product((-1, 0, 1), repeat=3)])
    left = cells.select(
        F.col("city").alias("city_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
        F.explode(offsets).alias("o"), "cx", "cy", "cz",
    ).select(
        "city_a", "lat_a", "lon_a",
        (F.col("cx") + F.col("o")[0]).alias("cx"), (F.col("cy") + F.col("o")[1]).alias("cy"),
        (F.col("cz") + F.col("o")[2]).alias("cz"),
    )
    right = cells.select(
        F.col("city").alias("city_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "cx", "cy", "cz"
    )
    cand = left.join(right, ["cx", "cy", "cz"]).where(F.col("city_a") < F.col("city_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return cand.select("city_a", "city_b", dist.alias("distance_km")).where(F.col("distance_km") <= limit_km)


def link_edges(points: DataFrame, limit_km: float) -> DataFrame:
    """Edges (``src``, ``dst``) whose connected components equal those of "within
    ``limit_km``", without comparing places that share a cell.

    Cells have edge ``limit_km / sqrt(3)``, so any two places in one cell are within the
    limit (to about 1e-6 km: an arc exceeds its chord by chord^3 / 24 R^2). Each place
    is linked to its cell's smallest name (one edge per place, however dense the
    cell); places in different cells up to two cells apart are compared by distance.
    """
    size = float(limit_km) / 3**0.5 * (1 - 1e-9)
    x, y, z = _unit_xyz(F.col("lat"), F.col("lon"))
    cells = points.select(
        "city", "lat", "lon",
        F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"), F.floor(z / size).alias("cz"),
    )
    rep = cells.groupBy("cx", "cy", "cz").agg(F.min("city").alias("rep"))
    same_cell = cells.join(rep, ["cx", "cy", "cz"]).where(F.col("city") != F.col("rep")).select(
        F.col("city").alias("src"), F.col("rep").alias("dst")
    )
    reach = range(-2, 3)
    offsets = F.array(
        *[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in itertools.product(reach, repeat=3) if (a, b, c) != (0, 0, 0)]
    )
    left = cells.select(
        F.col("city").alias("src"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
        F.explode(offsets).alias("o"), "cx", "cy", "cz",
    ).select(
        "src", "lat_a", "lon_a",
        (F.col("cx") + F.col("o")[0]).alias("cx"), (F.col("cy") + F.col("o")[1]).alias("cy"),
        (F.col("cz") + F.col("o")[2]).alias("cz"),
    )
    right = cells.select(F.col("city").alias("dst"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "cx", "cy", "cz")
    cross = (
        left.join(right, ["cx", "cy", "cz"])
        .where(F.col("src") < F.col("dst"))
        .where(haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= limit_km)
        .select("src", "dst")
    )
    return same_cell.unionByName(cross)


def valid_points(spark: SparkSession, root: str) -> DataFrame:
    loc = table(spark, root, "locations")
    return loc.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("city", "lat", "lon")


def near_duplicate_locations(spark: SparkSession, root: str, limit_km: float = 1.0) -> DataFrame:
    """Pairs of differently named places within ``limit_km``: likely the same place twice."""
    return pairs_within(valid_points(spark, root), limit_km)


def location_proximity_clusters(spark: SparkSession, root: str, link_km: float = 10.0) -> DataFrame:
    """Clusters of places linked by chains of neighbours closer than ``link_km``.

    The cluster id is the smallest place name in the cluster.
    """
    folder = new_run(spark, "location_proximity_clusters")
    pts = valid_points(spark, root)
    edges = link_edges(pts, link_km)
    labels = connected_components(spark, pts.select(F.col("city").alias("id")), edges, folder)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("city"), F.col("label").alias("cluster_id"), "cluster_size"
    )


# --- reference SQL (DuckDB dialect) -------------------------------------------------

LOCATION_VALIDATION_SQL = """
SELECT city, lat, lon, reason IS NULL AS valid, reason FROM (
  SELECT city, lat, lon,
         CASE WHEN lat IS NULL THEN 'missing_lat' WHEN lon IS NULL THEN 'missing_lon'
              WHEN isnan(lat) OR lat < -90 OR lat > 90 THEN 'lat_out_of_range'
              WHEN isnan(lon) OR lon < -180 OR lon > 180 THEN 'lon_out_of_range' END AS reason
  FROM locations)
"""
REQUEST_PLAN_SQL = """
SELECT city, lat AS latitude, lon AS longitude,
       'temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,wind_speed_10m,wind_direction_10m,weather_code'
         AS hourly,
       '2024-03-30' AS start_date, '2024-03-31' AS end_date, 'Europe/Madrid' AS timezone, 'kmh' AS wind_speed_unit
FROM locations
"""
# Brute force over all pairs: fine for a test-sized location list.
_PAIR_DISTANCES = """
WITH v AS (SELECT city, lat, lon FROM locations
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     p AS (SELECT a.city AS city_a, b.city AS city_b,
                  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
                    AS distance_km
           FROM v a JOIN v b ON a.city < b.city)
"""
NEAR_DUPLICATE_LOCATIONS_SQL = _PAIR_DISTANCES + "SELECT * FROM p WHERE distance_km <= 1.0"
BACKFILL_REQUESTS_SQL = """
WITH d AS (SELECT CAST(g AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY) r(g)),
     h AS (SELECT day, strftime(day, '%Y-%m-%d') || 'T' || lpad(CAST(i AS VARCHAR), 2, '0') || ':00' AS label
           FROM d, range(24) t(i) WHERE NOT (day = DATE '2024-03-31' AND i = 2)),
     p AS (SELECT city, lat, lon FROM locations WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     m AS (SELECT DISTINCT city, lat, lon, day FROM p, h WHERE NOT EXISTS
           (SELECT 1 FROM raw_weather w WHERE w.ciudad = city AND w.timestamp_hora = label)),
     i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS island FROM m)
SELECT city, lat AS latitude, lon AS longitude,
       'temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,wind_speed_10m,wind_direction_10m,weather_code'
         AS hourly,
       strftime(min(day), '%Y-%m-%d') AS start_date, strftime(max(day), '%Y-%m-%d') AS end_date,
       'Europe/Madrid' AS timezone, 'kmh' AS wind_speed_unit
FROM i GROUP BY city, lat, lon, island
"""
