"""Reports over the curated table: daily summaries, bands, profiles, episodes, rolling
statistics and gap filling. Each is a plain aggregation or window on the curated
table's key, so partial aggregation runs before every shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import local_hour_instant
from isobar.operators.islands import island_ids
from isobar.plans.common import curated

COMPASS_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def daily_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and local day: hours present, temperature range and mean, rain, wind."""
    return (
        curated(spark, root)
        .groupBy("ciudad", "fecha")
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.min("temperatura_c").alias("temp_min"),
            F.max("temperatura_c").alias("temp_max"),
            F.avg("temperatura_c").alias("temp_mean"),
            F.sum("precipitacion_mm").alias("precip_total"),
            F.max("velocidad_viento_kmh").alias("wind_max"),
        )
    )


def band_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """City-hours and distinct cities per local day and temperature band."""
    return (
        curated(spark, root)
        .groupBy("fecha", "categoria_temperatura")
        .agg(F.count(F.lit(1)).alias("n_hours"), F.countDistinct("ciudad").alias("n_cities"))
    )


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per city and hour of day: days seen, mean temperature and share of wet hours."""
    wet = F.sum(F.when(F.col("precipitacion_mm") > 0, 1).otherwise(0))
    known = F.count("precipitacion_mm")
    return (
        curated(spark, root)
        .groupBy("ciudad", "hora")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("temperatura_c").alias("temp_mean"),
            F.when(known > 0, wet / known).alias("wet_share"),
        )
    )


def weather_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """City-hours and distinct cities per local day and weather code."""
    return (
        curated(spark, root)
        .groupBy("fecha", "codigo_clima")
        .agg(F.count(F.lit(1)).alias("n_hours"), F.countDistinct("ciudad").alias("n_cities"))
    )


def wind_sector_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wind rose: hours and mean speed per city and 45-degree compass sector."""
    d = F.col("dir_viento_grados")
    idx = F.floor(F.pmod(d + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
    labels = F.array(*[F.lit(s) for s in COMPASS_SECTORS])
    sector = F.when(~F.isnan(d), F.element_at(labels, idx + 1))
    return (
        curated(spark, root)
        .where(d.isNotNull())
        .withColumn("sector", sector)
        .groupBy("ciudad", "sector")
        .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("velocidad_viento_kmh").alias("speed_mean"))
    )


def daily_means(df: DataFrame) -> DataFrame:
    return df.groupBy("ciudad", "fecha").agg(F.avg("temperatura_c").alias("temp_mean"))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day, mean temperature and its change from the previous calendar day.

    The previous day is found by an equi-join on (city, day - 1), so a missing day
    yields NULL instead of silently comparing with an older one.
    """
    m = daily_means(curated(spark, root))
    prev = m.select(
        "ciudad",
        F.date_format(F.date_add(F.try_to_date("fecha", "yyyy-MM-dd"), 1), "yyyy-MM-dd").alias("fecha"),
        F.col("temp_mean").alias("prev_mean"),
    ).where(F.col("fecha").isNotNull())
    return m.join(prev, ["ciudad", "fecha"], "left").select(
        "ciudad", "fecha", "temp_mean", "prev_mean", (F.col("temp_mean") - F.col("prev_mean")).alias("change")
    )


def hottest_cities_per_day(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The ``top`` cities by highest temperature on each local day (ties by name)."""
    mx = (
        curated(spark, root)
        .where(F.col("temperatura_c").isNotNull())
        .groupBy("fecha", "ciudad")
        .agg(F.max("temperatura_c").alias("temp_max"))
    )
    w = Window.partitionBy("fecha").orderBy(F.col("temp_max").desc(), F.col("ciudad").asc())
    return (
        mx.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("fecha", "rank", "ciudad", "temp_max")
    )


def _with_instant(df: DataFrame) -> DataFrame:
    return df.withColumn("__t", F.unix_seconds(local_hour_instant(F.col("timestamp_hora"), W.TIMEZONE)))


def rolling_24h_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour mean temperature and rain total for every curated city-hour.

    A range frame over the hour's instant (local label read in Europe/Madrid), so
    missing hours shrink the window instead of stretching it.
    """
    df = _with_instant(curated(spark, root))
    w = Window.partitionBy("ciudad").orderBy("__t").rangeBetween(-(24 * 3600 - 1), 0)
    return df.select(
        "ciudad",
        "timestamp_hora",
        F.count(F.lit(1)).over(w).alias("n_window"),
        F.avg("temperatura_c").over(w).alias("temp_mean_24h"),
        F.sum("precipitacion_mm").over(w).alias("precip_24h"),
    )


def _episodes(df: DataFrame, value: str, agg_name: str, agg) -> DataFrame:
    hours = F.floor(F.col("__t") / 3600)
    isl = island_ids(df, ["ciudad"], hours)
    return isl.groupBy("ciudad", "__island").agg(
        F.min_by("timestamp_hora", "__t").alias("start_hour"),
        F.max_by("timestamp_hora", "__t").alias("end_hour"),
        F.count(F.lit(1)).alias("n_hours"),
        agg(value).alias(agg_name),
    ).drop("__island")


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each city's runs of consecutive wet hours (instants one hour apart)."""
    wet = _with_instant(curated(spark, root)).where((F.col("precipitacion_mm") > 0) & F.col("__t").isNotNull())
    return _episodes(wet, "precipitacion_mm", "total_mm", F.sum)


def frost_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each city's runs of consecutive freezing hours (temperature below zero)."""
    cold = _with_instant(curated(spark, root)).where((F.col("temperatura_c") < 0) & F.col("__t").isNotNull())
    return _episodes(cold, "temperatura_c", "temp_min", F.min)


def temperature_gap_fill(spark: SparkSession, root: str, max_hours: int = 3) -> DataFrame:
    """Fill missing temperatures by linear interpolation between the nearest known hours
    of the same city, when both lie at most ``max_hours`` away."""
    df = _with_instant(curated(spark, root))
    known = F.when(F.col("temperatura_c").isNotNull(), F.struct(F.col("__t").alias("t"), F.col("temperatura_c").alias("v")))
    span = max_hours * 3600
    before = Window.partitionBy("ciudad").orderBy("__t").rangeBetween(-span, -1)
    after = Window.partitionBy("ciudad").orderBy("__t").rangeBetween(1, span)
    df = df.withColumn("__p", F.last(known, ignorenulls=True).over(before)).withColumn(
        "__n", F.first(known, ignorenulls=True).over(after)
    )
    p_t, p_v, n_t, n_v = F.col("__p.t"), F.col("__p.v"), F.col("__n.t"), F.col("__n.v")
    interp = p_v + (n_v - p_v) * (F.col("__t") - p_t) / (n_t - p_t)
    missing = F.col("temperatura_c").isNull()
    can = missing & F.col("__p").isNotNull() & F.col("__n").isNotNull()
    return df.select(
        "ciudad",
        "timestamp_hora",
        "temperatura_c",
        F.when(~missing, F.col("temperatura_c")).when(can, interp).alias("temp_filled"),
        can.alias("filled"),
    )


# --- reference SQL (DuckDB dialect) stating what the reports return -------------------

_LOCAL_EPOCH = "epoch(timezone('Europe/Madrid', strptime(timestamp_hora, '%Y-%m-%dT%H:%M')))"

DAILY_CITY_SUMMARY_SQL = """
SELECT ciudad, fecha, count(*) AS n_hours, min(temperatura_c) AS temp_min, max(temperatura_c) AS temp_max,
       avg(temperatura_c) AS temp_mean, sum(precipitacion_mm) AS precip_total, max(velocidad_viento_kmh) AS wind_max
FROM curated_weather GROUP BY ciudad, fecha
"""
BAND_COUNTS_PER_DAY_SQL = """
SELECT fecha, categoria_temperatura, count(*) AS n_hours, count(DISTINCT ciudad) AS n_cities
FROM curated_weather GROUP BY fecha, categoria_temperatura
"""
HOURLY_PROFILE_SQL = """
SELECT ciudad, hora, count(*) AS n_days, avg(temperatura_c) AS temp_mean,
       CASE WHEN count(precipitacion_mm) > 0
            THEN sum(CASE WHEN precipitacion_mm > 0 THEN 1 ELSE 0 END) / count(precipitacion_mm) END AS wet_share
FROM curated_weather GROUP BY ciudad, hora
"""
WEATHER_CODE_COUNTS_SQL = """
SELECT fecha, codigo_clima, count(*) AS n_hours, count(DISTINCT ciudad) AS n_cities
FROM curated_weather GROUP BY fecha, codigo_clima
"""
WIND_SECTOR_COUNTS_SQL = """
SELECT ciudad,
       (['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'])[
           CAST(floor((((dir_viento_grados + 22.5) % 360 + 360) % 360) / 45) AS INTEGER) + 1] AS sector,
       count(*) AS n_hours, avg(velocidad_viento_kmh) AS speed_mean
FROM curated_weather WHERE dir_viento_grados IS NOT NULL GROUP BY ALL
"""
DAY_OVER_DAY_CHANGE_SQL = """
WITH m AS (SELECT ciudad, fecha, avg(temperatura_c) AS temp_mean FROM curated_weather GROUP BY ciudad, fecha)
SELECT m.ciudad, m.fecha, m.temp_mean, p.temp_mean AS prev_mean, m.temp_mean - p.temp_mean AS change
FROM m LEFT JOIN m p ON p.ciudad = m.ciudad AND try_cast(p.fecha AS DATE) + 1 = try_cast(m.fecha AS DATE)
"""
HOTTEST_CITIES_PER_DAY_SQL = """
SELECT fecha, rank, ciudad, temp_max FROM (
  SELECT fecha, ciudad, temp_max,
         CAST(row_number() OVER (PARTITION BY fecha ORDER BY temp_max DESC, ciudad ASC) AS INTEGER) AS rank
  FROM (SELECT fecha, ciudad, max(temperatura_c) AS temp_max FROM curated_weather
        WHERE temperatura_c IS NOT NULL GROUP BY fecha, ciudad))
WHERE rank <= 3
"""
ROLLING_24H_STATS_SQL = f"""
SELECT ciudad, timestamp_hora,
       count(*) OVER w AS n_window, avg(temperatura_c) OVER w AS temp_mean_24h, sum(precipitacion_mm) OVER w AS precip_24h
FROM (SELECT *, {_LOCAL_EPOCH} AS t FROM curated_weather)
WINDOW w AS (PARTITION BY ciudad ORDER BY t RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
"""
RAIN_EPISODES_SQL = f"""
WITH wet AS (SELECT ciudad, timestamp_hora, precipitacion_mm, {_LOCAL_EPOCH} AS t
             FROM curated_weather WHERE precipitacion_mm > 0),
     g AS (SELECT *, floor(t / 3600) - row_number() OVER (PARTITION BY ciudad ORDER BY t) AS grp FROM wet)
SELECT ciudad, arg_min(timestamp_hora, t) AS start_hour, arg_max(timestamp_hora, t) AS end_hour,
       count(*) AS n_hours, sum(precipitacion_mm) AS total_mm
FROM g GROUP BY ciudad, grp
"""
FROST_SPELLS_SQL = f"""
WITH cold AS (SELECT ciudad, timestamp_hora, temperatura_c, {_LOCAL_EPOCH} AS t
              FROM curated_weather WHERE temperatura_c < 0),
     g AS (SELECT *, floor(t / 3600) - row_number() OVER (PARTITION BY ciudad ORDER BY t) AS grp FROM cold)
SELECT ciudad, arg_min(timestamp_hora, t) AS start_hour, arg_max(timestamp_hora, t) AS end_hour,
       count(*) AS n_hours, min(temperatura_c) AS temp_min
FROM g GROUP BY ciudad, grp
"""
TEMPERATURE_GAP_FILL_SQL = f"""
WITH d AS (SELECT ciudad, timestamp_hora, temperatura_c, {_LOCAL_EPOCH} AS t FROM curated_weather),
     n AS (SELECT *,
             last_value(CASE WHEN temperatura_c IS NOT NULL THEN t END IGNORE NULLS) OVER b AS pt,
             last_value(temperatura_c IGNORE NULLS) OVER b AS pv,
             first_value(CASE WHEN temperatura_c IS NOT NULL THEN t END IGNORE NULLS) OVER a AS nt,
             first_value(temperatura_c IGNORE NULLS) OVER a AS nv
           FROM d
           WINDOW b AS (PARTITION BY ciudad ORDER BY t RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING),
                  a AS (PARTITION BY ciudad ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 10800 FOLLOWING))
SELECT ciudad, timestamp_hora, temperatura_c,
       CASE WHEN temperatura_c IS NOT NULL THEN temperatura_c
            WHEN pt IS NOT NULL AND nt IS NOT NULL THEN pv + (nv - pv) * (t - pt) / (nt - pt) END AS temp_filled,
       (temperatura_c IS NULL AND pt IS NOT NULL AND nt IS NOT NULL) AS filled
FROM n
"""
