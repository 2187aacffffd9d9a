"""Version-history jobs over the raw table: validity intervals, forecast skill,
anomaly scores, compaction, retention and the JSON export of the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import local_hour_instant, parse_stamp, to_utc_datetime
from isobar.operators.dedup import latest_per_key
from isobar.plans.common import curated, gathered, import_days, new_run, raw
from isobar.sinks.tables import balanced, discard_stage, finish_rewrite, read_table, rewrite_days, stage

LEAD_BUCKETS = [(0, "after"), (6, "0-6"), (12, "6-12"), (24, "12-24"), (48, "24-48")]


def version_intervals(readings: DataFrame) -> DataFrame:
    """One row per distinct (key, load stamp) with ``valid_to`` (next stamp of the key),
    ``version_no`` (1 for the oldest) and ``is_current``.

    Distinct versions are taken first (a ``row_number() = 1`` per (key, stamp)), so
    repeated appends do not grow the window. Rows are shuffled once for both steps.
    """
    v = latest_per_key(gathered(readings.where(F.col(W.VERSION).isNotNull())), [*W.KEY, W.VERSION], W.VERSION)
    w = Window.partitionBy(*W.KEY).orderBy(W.VERSION)
    return v.select(
        *W.RAW_COLUMNS,
        F.lead(W.VERSION).over(w).alias("valid_to"),
        F.row_number().over(w).cast("bigint").alias("version_no"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def forecast_version_scd(spark: SparkSession, root: str) -> DataFrame:
    """Full version history of every reading as validity intervals, written by day."""
    folder = new_run(spark, "forecast_version_scd")
    path = f"{folder}/reading_versions"
    schema_cols = [*W.RAW_COLUMNS, "valid_to", "version_no", "is_current"]
    versions = version_intervals(raw(spark, root))
    versions.write.mode("overwrite").partitionBy(W.DAY).parquet(path)
    return spark.read.schema(versions.schema).parquet(path).select(*schema_cols)


def lead_bucket(lead_hours) -> F.Column:
    expr = None
    for edge, label in LEAD_BUCKETS:
        cond = lead_hours <= edge
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("48+"))


def forecast_errors(readings: DataFrame, tz: str = W.TIMEZONE) -> DataFrame:
    """Earlier versions' temperature against the final version, with their lead time.

    The final value of a key comes from its rows with the greatest stamp; keys whose
    final rows disagree or lack a temperature are dropped. One grouped aggregation (not
    a window) finds it, so a hot key is combined map-side: the greatest (stamp, value)
    belongs to the greatest stamp.
    """
    r = readings.where(F.col(W.VERSION).isNotNull())
    t = F.col("temperatura_c")
    at_last = lambda value: F.max(F.struct(F.col(W.VERSION).alias("stamp"), value.alias("value")))
    finals = (
        r.groupBy(*W.KEY)
        .agg(at_last(t).alias("__most"), at_last(-t).alias("__least"), at_last(t.isNull()).alias("__lacks"))
        .where(~F.col("__lacks.value") & (F.col("__most.value") == -F.col("__least.value")))
        .select(*W.KEY, F.col("__most.stamp").alias("__last"), F.col("__most.value").alias("final"))
    )
    earlier = r.where(F.col("temperatura_c").isNotNull()).join(finals, W.KEY).where(F.col(W.VERSION) < F.col("__last"))
    hour_start = F.unix_seconds(local_hour_instant(F.col("timestamp_hora"), tz))
    loaded = F.unix_seconds(parse_stamp(F.col(W.VERSION)))
    lead = (hour_start - loaded) / F.lit(3600.0)
    return earlier.select(
        "ciudad", "temperatura_c", "final", lead.alias("lead_h")
    ).where(F.col("lead_h").isNotNull())


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Forecast skill: mean absolute and signed gap to the final version per city and lead bucket."""
    e = forecast_errors(raw(spark, root))
    gap = F.col("temperatura_c") - F.col("final")
    return e.groupBy("ciudad", lead_bucket(F.col("lead_h")).alias("lead_bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(gap)).alias("mae"), F.avg(gap).alias("bias")
    )


def reading_anomaly_scores(spark: SparkSession, root: str, min_n: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Score every raw version against its city's curated mean and spread for that hour of day."""
    base = (
        curated(spark, root)
        .where(F.col("temperatura_c").isNotNull())
        .groupBy("ciudad", "hora")
        .agg(F.avg("temperatura_c").alias("mu"), F.stddev_pop("temperatura_c").alias("sigma"), F.count(F.lit(1)).alias("n"))
    )
    r = raw(spark, root).where(F.col("temperatura_c").isNotNull())
    j = r.join(base, ["ciudad", "hora"], "left")
    z = F.when((F.col("n") >= min_n) & (F.col("sigma") > 0), (F.col("temperatura_c") - F.col("mu")) / F.col("sigma"))
    return j.select("ciudad", "timestamp_hora", W.VERSION, "temperatura_c", z.alias("z")).withColumn(
        "is_anomaly", F.abs(F.col("z")) > z_limit
    )


def distinct_rows(readings: DataFrame) -> DataFrame:
    """Each distinct row once, laid out for a write by day."""
    return gathered(readings).dropDuplicates()


def raw_compact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the raw table with each distinct row once (every distinct version stays).

    The compacted table is written to a new folder, so the old one stays readable
    whenever the job stops.
    """
    path = f"{new_run(spark, 'raw_compact_dedup')}/raw_weather"
    distinct_rows(raw(spark, root)).write.partitionBy(W.DAY).parquet(path)
    return read_table(spark, path, W.RAW_SCHEMA)


def purge_days(spark: SparkSession, path: str, horizon: str) -> None:
    """Keep only the newest version of each reading on the table's days before ``horizon``."""
    finish_rewrite(spark, path, W.DAY, W.RAW_SCHEMA)
    old = read_table(spark, path, W.RAW_SCHEMA).where(F.col(W.DAY) < F.lit(horizon))
    old_days = [r[0] for r in old.select(W.DAY).distinct().collect()]
    staged_path = stage(latest_per_key(old, W.KEY, W.VERSION), path, W.DAY)
    # A day whose rows all lost to versions stored under another day must end up empty.
    rewrite_days(spark, staged_path, path, W.DAY, old_days, W.RAW_SCHEMA)
    discard_stage(spark, staged_path)


def raw_purge_superseded(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK, keep_days: int = 7) -> DataFrame:
    """On local days older than the horizon keep only the newest version of each reading;
    recent days (and rows without a day) stay whole. Only older partitions are rewritten."""
    from datetime import timedelta
    from zoneinfo import ZoneInfo

    horizon = (to_utc_datetime(as_of).astimezone(ZoneInfo(W.TIMEZONE)).date() - timedelta(days=keep_days)).isoformat()
    path = f"{new_run(spark, 'raw_purge_superseded')}/raw_weather"
    readings = raw(spark, root)
    old_days = readings.where(F.col(W.DAY) < F.lit(horizon)).select(W.DAY).distinct().collect()
    recent = import_days(readings, path, [r[0] for r in old_days])
    purge_days(spark, path, horizon)
    return read_table(spark, path, W.RAW_SCHEMA).unionByName(recent)


def pack_payloads(cur: DataFrame) -> DataFrame:
    """One API-shaped JSON document per (ciudad, fecha): ``{"hourly": {"time": [...], ...}}``.

    Rows are collected as structs (``collect_list`` of bare values would drop NULLs)
    and sorted by hour, so flattening by position gives the group's rows back. A
    group is one place-day: at most a few dozen hours.
    """
    item = F.struct(F.col("timestamp_hora").alias("t"), *[F.col(c).alias(v) for v, c in W.VARIABLE_COLUMNS.items()])
    g = cur.groupBy("ciudad", "fecha").agg(F.count(F.lit(1)).alias("n_hours"), F.array_sort(F.collect_list(item)).alias("__rows"))
    def field(name):
        return F.transform("__rows", lambda x: x[name])

    hourly = F.struct(field("t").alias("time"), *[field(v).alias(v) for v in W.HOURLY_VARIABLES])
    payload = F.to_json(F.struct(hourly.alias("hourly")), {"ignoreNullFields": "false"})
    return g.select("ciudad", "fecha", "n_hours", payload.alias("payload"))


def curated_export_json(spark: SparkSession, root: str) -> DataFrame:
    """Export the curated table as API-shaped JSON documents, JSON Lines partitioned by day."""
    folder = new_run(spark, "curated_export_json")
    path = f"{folder}/curated_export"
    balanced(pack_payloads(curated(spark, root)), "fecha").write.mode("overwrite").partitionBy("fecha").json(path)
    schema = "ciudad string, n_hours bigint, payload string, fecha string"
    return spark.read.schema(schema).json(path).select("ciudad", "fecha", "n_hours", "payload")


# --- reference SQL (DuckDB dialect) -------------------------------------------------

_RAW_COLS = (
    "ciudad, latitud, longitud, timestamp_hora, fecha, hora, temperatura_c, humedad_pct, "
    "temp_aparente_c, precipitacion_mm, velocidad_viento_kmh, dir_viento_grados, codigo_clima, cargado_en_utc"
)
_TIE_ORDER = (
    "latitud ASC NULLS LAST, longitud ASC NULLS LAST, fecha ASC NULLS LAST, hora ASC NULLS LAST, "
    "temperatura_c ASC NULLS LAST, humedad_pct ASC NULLS LAST, temp_aparente_c ASC NULLS LAST, "
    "precipitacion_mm ASC NULLS LAST, velocidad_viento_kmh ASC NULLS LAST, dir_viento_grados ASC NULLS LAST, "
    "codigo_clima ASC NULLS LAST"
)
READING_VERSION_INTERVALS_SQL = f"""
WITH v AS (SELECT {_RAW_COLS} FROM (
             SELECT *, row_number() OVER (PARTITION BY ciudad, timestamp_hora, cargado_en_utc ORDER BY {_TIE_ORDER}) AS rn
             FROM raw_weather WHERE cargado_en_utc IS NOT NULL) WHERE rn = 1)
SELECT *, lead(cargado_en_utc) OVER w AS valid_to, row_number() OVER w AS version_no,
       lead(cargado_en_utc) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY ciudad, timestamp_hora ORDER BY cargado_en_utc)
"""
FORECAST_ERROR_BY_LEAD_SQL = """
WITH r AS (SELECT * FROM raw_weather WHERE cargado_en_utc IS NOT NULL),
     l AS (SELECT ciudad, timestamp_hora, max(cargado_en_utc) AS last FROM r GROUP BY ALL),
     f AS (SELECT r.ciudad, r.timestamp_hora, l.last, min(temperatura_c) AS final
           FROM r JOIN l ON r.ciudad = l.ciudad AND r.timestamp_hora = l.timestamp_hora AND r.cargado_en_utc = l.last
           GROUP BY ALL HAVING count(temperatura_c) = count(*) AND min(temperatura_c) = max(temperatura_c)),
     e AS (SELECT r.ciudad, r.temperatura_c - f.final AS gap,
                  (epoch(timezone('Europe/Madrid', strptime(r.timestamp_hora, '%Y-%m-%dT%H:%M')))
                   - epoch(strptime(r.cargado_en_utc, '%Y-%m-%dT%H:%M:%S'))) / 3600.0 AS lead
           FROM r JOIN f ON r.ciudad = f.ciudad AND r.timestamp_hora = f.timestamp_hora
           WHERE r.temperatura_c IS NOT NULL AND r.cargado_en_utc < f.last)
SELECT ciudad,
       CASE WHEN lead <= 0 THEN 'after' WHEN lead <= 6 THEN '0-6' WHEN lead <= 12 THEN '6-12'
            WHEN lead <= 24 THEN '12-24' WHEN lead <= 48 THEN '24-48' ELSE '48+' END AS lead_bucket,
       count(*) AS n, avg(abs(gap)) AS mae, avg(gap) AS bias
FROM e GROUP BY ALL
"""
READING_ANOMALY_SCORES_SQL = """
WITH b AS (SELECT ciudad, hora, avg(temperatura_c) AS mu, stddev_pop(temperatura_c) AS sigma, count(*) AS n
           FROM curated_weather WHERE temperatura_c IS NOT NULL GROUP BY ALL)
SELECT r.ciudad, r.timestamp_hora, r.cargado_en_utc, r.temperatura_c,
       CASE WHEN b.n >= 5 AND b.sigma > 0 THEN (r.temperatura_c - b.mu) / b.sigma END AS z,
       abs(CASE WHEN b.n >= 5 AND b.sigma > 0 THEN (r.temperatura_c - b.mu) / b.sigma END) > 3 AS is_anomaly
FROM raw_weather r LEFT JOIN b ON r.ciudad = b.ciudad AND r.hora = b.hora
WHERE r.temperatura_c IS NOT NULL
"""
DISTINCT_RAW_ROWS_SQL = "SELECT DISTINCT * FROM raw_weather"
RAW_AFTER_PURGE_SQL = f"""
SELECT * FROM raw_weather WHERE fecha >= '2024-03-24' OR fecha IS NULL
UNION ALL
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY ciudad, timestamp_hora
                               ORDER BY cargado_en_utc DESC NULLS LAST, {_TIE_ORDER}) AS rn
  FROM raw_weather WHERE fecha < '2024-03-24') WHERE rn = 1
"""
