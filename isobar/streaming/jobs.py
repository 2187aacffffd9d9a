"""The streaming weather jobs. Each ``*_stream`` function starts a query and returns it;
the ``(spark, tables_root)`` jobs run one over a table until it is drained and return
the sink's final content."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isobar import weather as W
from isobar.functions.bands import temperature_band
from isobar.functions.timeops import parse_stamp
from isobar.operators.dedup import latest_per_key
from isobar.operators.islands import bucketed_gap_sessions
from isobar.operators.merge import guarded_upsert
from isobar.plans.common import curated, gathered, import_days, new_run, raw
from isobar.plans.curated import matching_partitions
from isobar.sinks.tables import balanced, discard_stage, finish_rewrite, partition_filter, read_table, rewrite_days, stage
from isobar.sources import responses as R
from isobar.sources.http import RESPONSE_SCHEMA
from isobar.streaming.common import (
    batch_partition_writer,
    latest_updates,
    read_partials,
    read_stream,
    run_available,
    table_pattern,
)

API_RESPONSES_SCHEMA = T.StructType([T.StructField("resp_id", T.LongType())] + RESPONSE_SCHEMA.fields)
LATEST_SCHEMA = T.StructType(W.RAW_SCHEMA.fields + [T.StructField("categoria_temperatura", T.StringType())])


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


# --- ingest -------------------------------------------------------------------------


def ingest_stream(
    spark: SparkSession, responses: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously flatten landed responses into the raw table (partitioned by ``fecha``)
    and land unusable responses in a quarantine table.

    Each row is stamped with its response's fetch time (UTC text, whole seconds). A
    micro-batch is read and decoded once for both tables. It writes below its batch id, which
    a retried batch replaces, so a restart neither loses nor repeats rows.
    """
    stamp = F.date_format(F.col("requested_at"), "yyyy-MM-dd'T'HH:mm:ss")

    def apply(df: DataFrame, batch_id: int) -> None:
        decoded = R.classify(df).drop("body").persist()
        rejects = decoded.where(F.col("outcome") != "ok").select("resp_id", "city", "http_status", "outcome", "error")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        rows = balanced(R.flatten(decoded, stamp), W.DAY)
        rows.write.mode("overwrite").partitionBy(W.DAY).parquet(f"{raw_path}/batch_id={batch_id}")
        decoded.unpersist()

    return _trigger(responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now).start()


def stream_ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed responses as a stream; returns the rows appended to the raw sink."""
    folder = new_run(spark, "stream_ingest_responses")
    src = read_stream(spark, table_pattern(root, "api_responses"), API_RESPONSES_SCHEMA)
    run_available(ingest_stream(spark, src, f"{folder}/raw_weather", f"{folder}/quarantine", f"{folder}/checkpoint"))
    return spark.read.schema(W.RAW_SCHEMA).parquet(f"{folder}/raw_weather").select(*W.RAW_COLUMNS)


# --- exact dedup --------------------------------------------------------------------


PASSED_SCHEMA = T.StructType(W.RAW_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def fresh_rows(rows: DataFrame, passed: DataFrame) -> DataFrame:
    """Each distinct row that is not among ``passed``, laid out for a write by day."""
    both = rows.withColumn("__passed", F.lit(False)).unionByName(passed.withColumn("__passed", F.lit(True)))
    return gathered(both).groupBy(*rows.columns).agg(F.max("__passed").alias("__passed")).where("NOT __passed").drop("__passed")


def dedup_stream(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct raw row once, however far apart its copies arrive.

    The sink itself remembers what has passed: each micro-batch is compared with the rows
    that earlier ones wrote for the same days. A retried batch replaces its own output.
    """

    def apply(df: DataFrame, batch_id: int) -> None:
        spark, rows = df.sparkSession, df.select(*W.RAW_COLUMNS)
        days = [r[0] for r in rows.select(W.DAY).distinct().collect()]
        try:
            passed = spark.read.schema(PASSED_SCHEMA).parquet(sink)
        except AnalysisException:  # the first batch
            passed = spark.createDataFrame([], PASSED_SCHEMA)
        passed = passed.where((F.col("batch_id") < batch_id) & partition_filter(W.DAY, days))
        fresh_rows(rows, passed.select(*W.RAW_COLUMNS)).write.mode("overwrite").partitionBy(W.DAY).parquet(f"{sink}/batch_id={batch_id}")

    return _trigger(raw_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now).start()


def stream_raw_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The distinct raw rows, as a stream over the raw table lets them pass."""
    folder = new_run(spark, "stream_raw_dedup")
    src = read_stream(spark, table_pattern(root, "raw_weather"), W.RAW_SCHEMA)
    run_available(dedup_stream(src, f"{folder}/raw_dedup", f"{folder}/checkpoint"))
    return spark.read.schema(PASSED_SCHEMA).parquet(f"{folder}/raw_dedup").select(*W.RAW_COLUMNS)


# --- newest version per key and curated upserts --------------------------------------


def _key_day(df: DataFrame) -> DataFrame:
    # State partitions are derived from the key, so one key always lives in one partition.
    return df.withColumn("key_day", F.substring(W.HOUR, 1, 10))


def upsert_batch_guarded(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, part: str) -> None:
    """Merge one micro-batch into the table at ``path`` keeping the newest version per key.

    The batch is merged with the table's touched partitions only (a ``row_number`` over
    target and batch, target first on equal stamps), staged, and written back partition
    by partition. Re-applying the same batch leaves the table unchanged.
    """
    finish_rewrite(spark, path, part, schema)
    days = [r[0] for r in batch.select(part).distinct().collect()]
    if not days:
        return
    try:
        existing = read_table(spark, path, schema)
    except AnalysisException:  # first batch: the table does not exist yet
        existing = None
    if existing is None:
        touched, merged = days, latest_per_key(batch, W.KEY, W.VERSION)
    else:
        touched = matching_partitions(existing, batch, days) if part == W.DAY else days
        merged = guarded_upsert(existing.where(partition_filter(part, touched)), batch, W.KEY, W.VERSION)
    merged_path = stage(merged, path, part)
    rewrite_days(spark, merged_path, path, part, touched, schema)
    discard_stage(spark, merged_path)


STATE_SCHEMA = T.StructType(LATEST_SCHEMA.fields + [T.StructField("key_day", T.StringType())])


def latest_per_key_stream(spark: SparkSession, raw_stream: DataFrame, state_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain the newest version of every reading as rows stream in, in any order.

    A row replaces the stored one only when its stamp is greater (NULL loses), so a
    late, older row never overwrites a newer one.
    """

    def apply(df: DataFrame, batch_id: int) -> None:
        rows = _key_day(df.withColumn("categoria_temperatura", temperature_band("temperatura_c")))
        upsert_batch_guarded(spark, rows.select(*STATE_SCHEMA.fieldNames()), state_path, STATE_SCHEMA, "key_day")

    return _trigger(raw_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now).start()


def stream_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run(spark, "stream_latest_per_key")
    src = read_stream(spark, table_pattern(root, "raw_weather"), W.RAW_SCHEMA)
    run_available(latest_per_key_stream(spark, src, f"{folder}/latest", f"{folder}/checkpoint"))
    return read_table(spark, f"{folder}/latest", STATE_SCHEMA).select(*LATEST_SCHEMA.fieldNames())


def curated_upsert_stream(spark: SparkSession, raw_stream: DataFrame, curated_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert streamed raw rows into the curated table, never letting an older version
    overwrite a newer one; a winning raw row is labelled and stamped with the time its
    micro-batch was written. Only the days a micro-batch touches are rewritten."""

    def apply(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            *W.RAW_COLUMNS,
            F.current_timestamp().alias("transformado_en"),
            temperature_band("temperatura_c").alias("categoria_temperatura"),
        )
        upsert_batch_guarded(spark, rows, curated_path, W.CURATED_SCHEMA, W.DAY)

    return _trigger(raw_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now).start()


def stream_curated_upsert(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run(spark, "stream_curated_upsert")
    path, target = f"{folder}/curated_weather", curated(spark, root)
    loaded = raw(spark, root)
    days = [r[0] for r in loaded.select(W.DAY).distinct().collect()]
    others = import_days(target, path, matching_partitions(target, loaded, days))
    src = read_stream(spark, table_pattern(root, "raw_weather"), W.RAW_SCHEMA)
    run_available(curated_upsert_stream(spark, src, path, f"{folder}/checkpoint"))
    return read_table(spark, path, W.CURATED_SCHEMA).unionByName(others)


# --- windowed counts, sessions, alerts ------------------------------------------------

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ciudad", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def load_counts_stream(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows per city in one-hour tumbling windows of load time, every late row counted.

    A stateful streaming aggregation in update mode with no watermark: each window's
    count stays open forever, and every micro-batch emits the new totals of the windows
    it changed. The sink keeps each batch's updates under its batch id; the newest
    update of a window is its total.
    """
    t = parse_stamp(F.col(W.VERSION))
    agg = (
        raw_stream.where(t.isNotNull())
        .groupBy("ciudad", F.window(t, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("ciudad", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_partition_writer(sink, lambda d: d))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def stream_load_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run(spark, "stream_load_counts_hourly")
    src = read_stream(spark, table_pattern(root, "raw_weather"), W.RAW_SCHEMA)
    run_available(load_counts_stream(src, f"{folder}/counts", f"{folder}/checkpoint"))
    return latest_updates(spark, f"{folder}/counts", COUNTS_SCHEMA, ["ciudad", "window_start"])


LOAD_TIMES_SCHEMA = T.StructType(
    [T.StructField("ciudad", T.StringType()), T.StructField("load_time", T.TimestampType()), T.StructField("n_rows", T.LongType())]
)


def load_times_stream(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Collapse streamed rows to (city, load time, rows) per micro-batch.

    Sessions can merge when a late load fills a gap, so they are not final until the
    stream is read; what the stream keeps is the compact per-load count, written
    idempotently per batch id, from which :func:`sessions_from_loads` builds sessions.
    """
    t = parse_stamp(F.col(W.VERSION))

    def build(df: DataFrame) -> DataFrame:
        return df.where(t.isNotNull()).groupBy("ciudad", t.alias("load_time")).agg(F.count(F.lit(1)).alias("n_rows"))

    writer = raw_stream.writeStream.foreachBatch(batch_partition_writer(sink, build))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def sessions_from_loads(loads: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each city's load times separated by quiet gaps over ``gap_minutes``.

    Sessionized per (city, day) and stitched across days, so a city with far more loads
    than the others is still spread over many tasks.
    """
    per_load = loads.groupBy("ciudad", "load_time").agg(F.sum("n_rows").alias("n_rows"))
    per_load = per_load.withColumn("__t", F.unix_seconds("load_time"))
    s = bucketed_gap_sessions(per_load, ["ciudad"], "__t", gap_minutes * 60)
    return s.groupBy("ciudad", "__session").agg(
        F.min("load_time").alias("session_start"),
        F.max("load_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_loads"),
        F.sum("n_rows").alias("n_rows"),
    ).drop("__session")


def stream_load_sessions(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run(spark, "stream_load_sessions")
    src = read_stream(spark, table_pattern(root, "raw_weather"), W.RAW_SCHEMA)
    run_available(load_times_stream(src, f"{folder}/loads", f"{folder}/checkpoint"))
    return sessions_from_loads(read_partials(spark, f"{folder}/loads", LOAD_TIMES_SCHEMA))


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ciudad", T.StringType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("first_seen", T.StringType()),
        T.StructField("first_hour", T.StringType()),
        T.StructField("temp_min", T.DoubleType()),
    ]
)


def frost_alerts_stream(raw_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per city and local day with a freezing loaded version: the first stamp
    that showed frost, its earliest freezing hour, and the lowest temperature seen.

    An update-mode aggregation (min of (stamp, hour) and min temperature): arrival
    order does not matter, and the sink keeps each batch's updates by batch id.
    """
    frozen = raw_stream.where((F.col("temperatura_c") < 0) & F.col(W.VERSION).isNotNull())
    agg = frozen.groupBy("ciudad", "fecha").agg(
        F.min(F.struct(F.col(W.VERSION).alias("s"), F.col(W.HOUR).alias("h"))).alias("first"),
        F.min("temperatura_c").alias("temp_min"),
    ).select("ciudad", "fecha", F.col("first.s").alias("first_seen"), F.col("first.h").alias("first_hour"), "temp_min")
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_partition_writer(sink, lambda d: d))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def stream_frost_alerts(spark: SparkSession, root: str) -> DataFrame:
    folder = new_run(spark, "stream_frost_alerts")
    src = read_stream(spark, table_pattern(root, "raw_weather"), W.RAW_SCHEMA)
    run_available(frost_alerts_stream(src, f"{folder}/alerts", f"{folder}/checkpoint"))
    return latest_updates(spark, f"{folder}/alerts", ALERT_SCHEMA, ["ciudad", "fecha"])


# --- reference SQL (DuckDB dialect) -------------------------------------------------

_STAMP_OK = (
    "coalesce(regexp_full_match(cargado_en_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)"
)
DISTINCT_RAW_ROWS_SQL = "SELECT DISTINCT * FROM raw_weather"
HOURLY_LOAD_COUNTS_SQL = f"""
SELECT ciudad, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end, count(*) AS n_rows
FROM (SELECT ciudad, try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S') AS t FROM raw_weather WHERE {_STAMP_OK})
GROUP BY ALL
"""
LOAD_SESSIONS_SQL = f"""
WITH l AS (SELECT ciudad, try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S') AS t, count(*) AS n
           FROM raw_weather WHERE {_STAMP_OK} GROUP BY ALL),
     s AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY ciudad ORDER BY t) IS NULL
                            OR t - lag(t) OVER (PARTITION BY ciudad ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
           FROM l),
     g AS (SELECT *, sum(brk) OVER (PARTITION BY ciudad ORDER BY t) AS sid FROM s)
SELECT ciudad, min(t) AS session_start, max(t) AS session_end, count(*) AS n_loads, sum(n) AS n_rows
FROM g GROUP BY ciudad, sid
"""
FROST_ALERTS_SQL = """
WITH f AS (SELECT * FROM raw_weather WHERE temperatura_c < 0 AND cargado_en_utc IS NOT NULL),
     s AS (SELECT ciudad, fecha, min(cargado_en_utc) AS first_seen, min(temperatura_c) AS temp_min FROM f GROUP BY ALL)
SELECT s.ciudad, s.fecha, s.first_seen,
       (SELECT min(timestamp_hora) FROM f WHERE f.ciudad = s.ciudad AND f.fecha IS NOT DISTINCT FROM s.fecha
                                            AND f.cargado_en_utc = s.first_seen) AS first_hour,
       s.temp_min
FROM s
"""
STREAM_INGEST_ROWS_SQL = """
WITH ok AS (SELECT *, CAST(json_array_length(body, '$.hourly.time') AS BIGINT) AS n FROM api_responses
            WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.hourly') = 'OBJECT' AND json_type(body, '$.hourly.time') = 'ARRAY'
              AND json_array_length(body, '$.hourly.time') > 0),
     p AS (SELECT ok.*, t.i, json_extract_string(body, '$.hourly.time[' || t.i || ']') AS ts FROM ok, range(0, n) AS t(i))
SELECT city AS ciudad, lat AS latitud, lon AS longitud, ts AS timestamp_hora, substr(ts, 1, 10) AS fecha,
       try_cast(substr(ts, 12, 2) AS BIGINT) AS hora,
       try_cast(json_extract_string(body, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temperatura_c,
       try_cast(json_extract_string(body, '$.hourly.relative_humidity_2m[' || i || ']') AS DOUBLE) AS humedad_pct,
       try_cast(json_extract_string(body, '$.hourly.apparent_temperature[' || i || ']') AS DOUBLE) AS temp_aparente_c,
       try_cast(json_extract_string(body, '$.hourly.precipitation[' || i || ']') AS DOUBLE) AS precipitacion_mm,
       try_cast(json_extract_string(body, '$.hourly.wind_speed_10m[' || i || ']') AS DOUBLE) AS velocidad_viento_kmh,
       try_cast(json_extract_string(body, '$.hourly.wind_direction_10m[' || i || ']') AS DOUBLE) AS dir_viento_grados,
       CAST(trunc(try_cast(json_extract_string(body, '$.hourly.weather_code[' || i || ']') AS DOUBLE)) AS BIGINT)
         AS codigo_clima,
       strftime(requested_at, '%Y-%m-%dT%H:%M:%S') AS cargado_en_utc
FROM p
"""
