"""Raw-table quality reports: row counts, versions, loads, duplicates, gaps, ties,
consistency checks, sketches and a review sample.

The raw table is the largest (append-only, many versions per reading, one place may
hold a large share of rows), so every report here is an aggregation with map-side
combine on its key; nothing gathers a place's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import DAY_REGEX, LOCAL_HOUR_PATTERN, is_local_hour_label, parse_stamp
from isobar.operators.sampling import bernoulli_sample_with_floor
from isobar.operators.sketches import distinct_counts, quantiles
from isobar.plans.common import curated, new_run, raw
from isobar.sinks.tables import write_quarantine


def rows_per_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct hours and distinct loads per city and local day."""
    return raw(spark, root).groupBy("ciudad", "fecha").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("timestamp_hora").alias("n_hours"),
        F.countDistinct(W.VERSION).alias("n_loads"),
        F.min(W.VERSION).alias("first_load"),
        F.max(W.VERSION).alias("last_load"),
    )


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per reading key: rows, distinct loads, first and last load, temperature spread."""
    return (
        raw(spark, root)
        .groupBy(*W.KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(W.VERSION).alias("n_versions"),
            F.min(W.VERSION).alias("first_load"),
            F.max(W.VERSION).alias("last_load"),
            F.min("temperatura_c").alias("temp_min"),
            F.max("temperatura_c").alias("temp_max"),
        )
        .withColumn("temp_range", F.col("temp_max") - F.col("temp_min"))
    )


def null_rate_per_variable(spark: SparkSession, root: str) -> DataFrame:
    """Per local day and measure: rows, rows with the measure NULL, and their share."""
    per_day = raw(spark, root).groupBy("fecha").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.col(m).isNull().cast("bigint")).alias(m) for m in W.MEASURES],
    )
    long = per_day.unpivot(["fecha", "n_rows"], W.MEASURES, "variable", "n_null")
    return long.select(
        "fecha", "variable", "n_rows", F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
    )


def duplicate_load_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per city and load stamp, rows that are extra exact copies of another row."""
    copies = raw(spark, root).groupBy(*W.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    return (
        copies.groupBy("ciudad", W.VERSION)
        .agg(
            F.sum("__c").alias("n_rows"),
            F.sum(F.col("__c") - 1).alias("dup_rows"),
            F.max("__c").alias("__max"),
        )
        .where(F.col("__max") > 1)
        .drop("__max")
    )


def load_batches(spark: SparkSession, root: str) -> DataFrame:
    """Reconstructed load batches: hours covered and how many days behind each load was."""
    b = raw(spark, root).groupBy("ciudad", W.VERSION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("timestamp_hora").alias("n_hours"),
        F.min("timestamp_hora").alias("first_hour"),
        F.max("timestamp_hora").alias("last_hour"),
    )
    load_day = F.try_to_date(F.substring(W.VERSION, 1, 10), "yyyy-MM-dd")
    last_day = F.try_to_date(F.substring("last_hour", 1, 10), "yyyy-MM-dd")
    return b.withColumn("days_behind", F.datediff(load_day, last_day).cast("bigint"))


def expected_local_hours(days: DataFrame, tz: str = W.TIMEZONE) -> DataFrame:
    """(fecha, hour) for every hour label that exists on that local day in ``tz``.

    A label exists when local -> UTC -> local gives it back; the spring-forward hour
    does not, and the repeated autumn label appears once.
    """
    h = days.select("fecha", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    label = F.concat(F.col("fecha"), F.lit("T"), F.lpad(F.col("h").cast("string"), 2, "0"), F.lit(":00"))
    local = F.try_to_timestamp(label, F.lit(LOCAL_HOUR_PATTERN))
    back = F.from_utc_timestamp(F.to_utc_timestamp(local, tz), tz)
    return h.where(back == local).select("fecha", F.col("h").cast("bigint").alias("h"))


def missing_hours_report(spark: SparkSession, root: str) -> DataFrame:
    """For each city and local day present in raw, the local hours with no reading at all."""
    r = raw(spark, root)
    pairs = r.select("ciudad", "fecha").where(
        F.col("fecha").rlike(DAY_REGEX) & F.try_to_date("fecha", "yyyy-MM-dd").isNotNull()
    ).distinct()
    expected = pairs.join(expected_local_hours(pairs.select("fecha").distinct()), "fecha")
    present = (
        r.where(is_local_hour_label(F.col("timestamp_hora")))
        .select(
            "ciudad",
            F.substring("timestamp_hora", 1, 10).alias("fecha"),
            F.substring("timestamp_hora", 12, 2).cast("bigint").alias("h"),
        )
        .distinct()
    )
    gaps = expected.join(present, ["ciudad", "fecha", "h"], "left_anti")
    return gaps.groupBy("ciudad", "fecha").agg(
        F.count(F.lit(1)).alias("n_missing"), F.array_sort(F.collect_list("h")).alias("missing")
    )


def tied_versions_report(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys whose newest load stamp is shared by different rows.

    Copies are counted first, so a reading that was appended over and over is one row when
    versions are ranked; the ranking forwards only the newest of each task.
    """
    r = raw(spark, root).dropna(subset=[*W.KEY, W.VERSION])
    distinct = r.groupBy(*W.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    newest_first = Window.partitionBy(*W.KEY).orderBy(F.col(W.VERSION).desc())
    top = distinct.withColumn("__rank", F.rank().over(newest_first)).where(F.col("__rank") == 1)
    return (
        top.groupBy(*W.KEY, F.col(W.VERSION).alias("newest_stamp"))
        .agg(
            F.sum("__c").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.array_sort(F.collect_set("temperatura_c")).alias("temps"),
        )
        .where(F.col("n_distinct") >= 2)
    )


CONSISTENCY_CHECKS = ["timestamp_format", "fecha_mismatch", "hora_mismatch", "stamp_format"]


def consistency_failures(df: DataFrame) -> DataFrame:
    """Raw rows breaking the table's own derivation rules, with the failed checks in order."""
    ts = F.col("timestamp_hora")
    hour_of_label = F.substring(ts, 12, 2).try_cast("bigint")
    checks = [
        ~is_local_hour_label(ts),
        F.col("fecha").isNull() | ~F.coalesce(F.col("fecha") == F.substring(ts, 1, 10), F.lit(False)),
        F.col("hora").isNull() | ~F.coalesce(F.col("hora") == hour_of_label, F.lit(False)),
        parse_stamp(F.col(W.VERSION)).isNull(),
    ]
    failed = F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in zip(checks, CONSISTENCY_CHECKS)]))
    return df.withColumn("failed", failed).where(F.size("failed") > 0)


def raw_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw rows that break the derivation rules; returns the quarantined rows."""
    folder = new_run(spark, "raw_consistency_check")
    path = f"{folder}/raw_quarantine"
    write_quarantine(consistency_failures(raw(spark, root)), path)
    return spark.read.parquet(path).select(*W.RAW_COLUMNS, "failed")


def approx_distinct_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct city-hours and cities per local day."""
    r = raw(spark, root).where(F.col("fecha").isNotNull())
    return distinct_counts(
        r,
        ["fecha"],
        {"keys_est": F.struct("ciudad", "timestamp_hora"), "cities_est": F.col("ciudad")},
    )


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of each city's curated temperature."""
    q = quantiles(curated(spark, root), ["ciudad"], "temperatura_c", [0.5, 0.9, 0.99])
    return q.select("ciudad", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_cities_by_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with most raw rows, to spot skew.

    Counting per city is a hash aggregation whose map side already collapses each
    task's rows to one per city, so exact counts cost no more shuffle than a sketch;
    the top-k is a ``TakeOrderedAndProject`` (per-task top-k, then a merge).
    """
    counts = raw(spark, root).groupBy("ciudad").agg(F.count(F.lit(1)).alias("est_rows"))
    top = counts.orderBy(F.col("est_rows").desc(), F.col("ciudad").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("est_rows").desc(), F.col("ciudad").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ciudad", "est_rows")


def stratified_sample_per_city(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible 1% Bernoulli sample of raw rows with at least one row per city."""
    return bernoulli_sample_with_floor(raw(spark, root), ["ciudad"], fraction, seed)


# --- reference SQL (DuckDB dialect) stating what the reports return -------------------

ROWS_PER_CITY_DAY_SQL = """
SELECT ciudad, fecha, count(*) AS n_rows, count(DISTINCT timestamp_hora) AS n_hours,
       count(DISTINCT cargado_en_utc) AS n_loads, min(cargado_en_utc) AS first_load, max(cargado_en_utc) AS last_load
FROM raw_weather GROUP BY ciudad, fecha
"""
VERSION_HISTORY_SQL = """
SELECT ciudad, timestamp_hora, count(*) AS n_rows, count(DISTINCT cargado_en_utc) AS n_versions,
       min(cargado_en_utc) AS first_load, max(cargado_en_utc) AS last_load,
       min(temperatura_c) AS temp_min, max(temperatura_c) AS temp_max, max(temperatura_c) - min(temperatura_c) AS temp_range
FROM raw_weather GROUP BY ciudad, timestamp_hora
"""
NULL_RATE_PER_VARIABLE_SQL = """
SELECT fecha, variable, n_rows, n_null, n_null / n_rows AS null_share FROM (
  SELECT fecha, count(*) AS n_rows,
         count(*) FILTER (WHERE temperatura_c IS NULL) AS temperatura_c,
         count(*) FILTER (WHERE humedad_pct IS NULL) AS humedad_pct,
         count(*) FILTER (WHERE temp_aparente_c IS NULL) AS temp_aparente_c,
         count(*) FILTER (WHERE precipitacion_mm IS NULL) AS precipitacion_mm,
         count(*) FILTER (WHERE velocidad_viento_kmh IS NULL) AS velocidad_viento_kmh,
         count(*) FILTER (WHERE dir_viento_grados IS NULL) AS dir_viento_grados,
         count(*) FILTER (WHERE codigo_clima IS NULL) AS codigo_clima
  FROM raw_weather GROUP BY fecha)
UNPIVOT (n_null FOR variable IN (temperatura_c, humedad_pct, temp_aparente_c, precipitacion_mm,
                                 velocidad_viento_kmh, dir_viento_grados, codigo_clima))
"""
DUPLICATE_LOAD_DETECTION_SQL = """
SELECT ciudad, cargado_en_utc, sum(copies) AS n_rows, sum(copies - 1) AS dup_rows
FROM (SELECT *, count(*) AS copies FROM raw_weather GROUP BY ALL)
GROUP BY ciudad, cargado_en_utc HAVING max(copies) > 1
"""
LOAD_BATCHES_SQL = """
SELECT ciudad, cargado_en_utc, count(*) AS n_rows, count(DISTINCT timestamp_hora) AS n_hours,
       min(timestamp_hora) AS first_hour, max(timestamp_hora) AS last_hour,
       CAST(try_cast(substr(cargado_en_utc, 1, 10) AS DATE) - try_cast(substr(max(timestamp_hora), 1, 10) AS DATE) AS BIGINT)
         AS days_behind
FROM raw_weather GROUP BY ciudad, cargado_en_utc
"""
TOP_CITIES_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, ciudad ASC) AS INTEGER) AS rank, ciudad, est_rows
FROM (SELECT ciudad, count(*) AS est_rows FROM raw_weather GROUP BY ciudad)
QUALIFY rank <= 10
"""
TIED_VERSIONS_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM raw_weather GROUP BY ALL),
     n AS (SELECT ciudad, timestamp_hora, max(cargado_en_utc) AS newest_stamp FROM raw_weather GROUP BY ALL)
SELECT d.ciudad, d.timestamp_hora, n.newest_stamp, sum(copies) AS n_rows, count(*) AS n_distinct,
       list_sort(list_distinct(list(temperatura_c))) AS temps
FROM d JOIN n ON d.ciudad = n.ciudad AND d.timestamp_hora = n.timestamp_hora AND d.cargado_en_utc = n.newest_stamp
GROUP BY d.ciudad, d.timestamp_hora, n.newest_stamp HAVING count(*) >= 2
"""
RAW_CONSISTENCY_FAILURES_SQL = """
WITH c AS (
  SELECT *,
    NOT coalesce(regexp_full_match(timestamp_hora, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:00')
                 AND try_strptime(timestamp_hora, '%Y-%m-%dT%H:%M') IS NOT NULL, false) AS c1,
    fecha IS NULL OR NOT coalesce(fecha = substr(timestamp_hora, 1, 10), false) AS c2,
    hora IS NULL OR NOT coalesce(hora = try_cast(substr(timestamp_hora, 12, 2) AS BIGINT), false) AS c3,
    NOT coalesce(regexp_full_match(cargado_en_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) AS c4
  FROM raw_weather)
SELECT ciudad, latitud, longitud, timestamp_hora, fecha, hora, temperatura_c, humedad_pct, temp_aparente_c,
       precipitacion_mm, velocidad_viento_kmh, dir_viento_grados, codigo_clima, cargado_en_utc,
       list_filter([CASE WHEN c1 THEN 'timestamp_format' END, CASE WHEN c2 THEN 'fecha_mismatch' END,
                    CASE WHEN c3 THEN 'hora_mismatch' END, CASE WHEN c4 THEN 'stamp_format' END], lambda x: x IS NOT NULL)
         AS failed
FROM c WHERE c1 OR c2 OR c3 OR c4
"""
MISSING_HOURS_SQL = """
WITH pairs AS (SELECT DISTINCT ciudad, fecha FROM raw_weather
               WHERE regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL),
     hours AS (SELECT d.fecha, h.h FROM (SELECT DISTINCT fecha FROM pairs) d, range(0, 24) AS h(h)
               WHERE timezone('Europe/Madrid', timezone('Europe/Madrid', strptime(d.fecha, '%Y-%m-%d') + to_hours(h.h)))
                     = strptime(d.fecha, '%Y-%m-%d') + to_hours(h.h)),
     present AS (SELECT DISTINCT ciudad, timestamp_hora FROM raw_weather)
SELECT p.ciudad, p.fecha, count(*) AS n_missing, list_sort(list(h.h)) AS missing
FROM pairs p JOIN hours h ON p.fecha = h.fecha
WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.ciudad = p.ciudad
                  AND x.timestamp_hora = p.fecha || 'T' || lpad(CAST(h.h AS VARCHAR), 2, '0') || ':00')
GROUP BY p.ciudad, p.fecha
"""
