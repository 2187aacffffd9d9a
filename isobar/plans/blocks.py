"""The building blocks of ingest and curation as queries of their own, each over the
tables: useful for inspecting one step of a run without running the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.bands import temperature_band
from isobar.functions.timeops import clock, date_in_zone, duration_parts, split_date_hour
from isobar.operators.dedup import latest_per_key
from isobar.plans import curated as _curated
from isobar.plans import ingest as _ingest
from isobar.plans.common import curated, new_run, raw, table
from isobar.plans.curated import build_rebuild_rows, today_readings
from isobar.plans.elapsed import trigger_diff_dates
from isobar.plans.ingest import build_batch
from isobar.sinks.catalog import append_to_table, ensure_database, ensure_table
from isobar.sinks.tables import conform, read_table, write_json_snapshot
from isobar.sources import responses as R


def location_table(spark: SparkSession, root: str) -> DataFrame:
    """The places to fetch; an empty list falls back to the five default cities."""
    loc = table(spark, root, "locations").select("city", "lat", "lon")
    if loc.isEmpty():
        return spark.createDataFrame(W.DEFAULT_LOCATIONS, "city string, lat double, lon double")
    return loc


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw table read under its declared schema and column order."""
    return raw(spark, root)


def filter_local_day(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Raw rows of the clock's local day in Europe/Madrid (a pushed-down text filter)."""
    return today_readings(raw(spark, root), as_of)


def band_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its temperature band."""
    return raw(spark, root).withColumn("categoria_temperatura", temperature_band("temperatura_c"))


def latest_per_key_all(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every reading key over the whole raw table."""
    return latest_per_key(raw(spark, root), W.KEY, W.VERSION)


def rows_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per city."""
    return raw(spark, root).groupBy("ciudad").agg(F.count(F.lit(1)).alias("n_rows"))


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Total raw rows (a Parquet count decodes no columns)."""
    return raw(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))


def arrays_to_rows(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Typed raw rows of every usable landed response, without loading them."""
    rows, _ = build_batch(table(spark, root, "api_responses"), as_of)
    return rows


def drop_empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Successful responses that carry no hours (missing, null or empty ``time``)."""
    c = R.classify(table(spark, root, "api_responses"))
    return c.where(F.col("outcome") == "empty").select("resp_id", "city", "start_date", "end_date", "body")


def fetch_error_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that yield no rows, each with the reason it was set aside."""
    c = R.classify(table(spark, root, "api_responses"))
    return c.where(F.col("outcome") != "ok").select("resp_id", "city", "http_status", "outcome", "error")


def merge_update_matched(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Today's curated rows whose key already exists in the curated table (updates)."""
    src = build_rebuild_rows(raw(spark, root), as_of)
    return src.join(curated(spark, root).select(*W.KEY), W.KEY, "left_semi")


def merge_insert_new(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Today's curated rows whose key is new to the curated table (inserts)."""
    src = build_rebuild_rows(raw(spark, root), as_of)
    return src.join(curated(spark, root).select(*W.KEY), W.KEY, "left_anti")


def split_date_hour_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows' day and hour derived again from their local hour label."""
    day, hour = split_date_hour(F.col("timestamp_hora"))
    return raw(spark, root).select("ciudad", "timestamp_hora", day.alias("fecha_from_label"), hour.alias("hora_from_label"))


def date_in_zone_of_requests(spark: SparkSession, root: str, tz: str = W.TIMEZONE) -> DataFrame:
    """Each request's send time as a UTC date and as the local date in ``tz``."""
    r = table(spark, root, "api_responses")
    return r.select("resp_id", F.to_date("requested_at").alias("utc_date"), date_in_zone(F.col("requested_at"), tz).alias("local_date"))


def format_time_text(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Each trigger run's elapsed time as text, ``N días, HH:MM:SS`` (NULL when unreadable)."""
    d = trigger_diff_dates(table(spark, root, "trigger_runs"))
    p = duration_parts(F.col("parsed"), clock(as_of))
    text = F.format_string("%d días, %02d:%02d:%02d", p["dias"], p["horas"], p["minutos"], p["segundos"])
    return d.select("run_id", "raw", F.when(F.col("parsed").isNotNull(), text).alias("elapsed_text"))


def json_snapshot(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Snapshot an ingest batch as JSON Lines (NULLs and non-ASCII kept), then load it back
    under the declared raw schema, failing fast on malformed lines and NULL keys."""
    folder = new_run(spark, "json_snapshot")
    rows, _ = build_batch(table(spark, root, "api_responses"), as_of)
    write_json_snapshot(conform(rows, W.RAW_SCHEMA, W.REQUIRED_RAW_COLUMNS), f"{folder}/snapshot")
    back = spark.read.schema(W.RAW_SCHEMA).option("mode", "FAILFAST").json(f"{folder}/snapshot")
    return conform(back, W.RAW_SCHEMA, W.REQUIRED_RAW_COLUMNS)


def write_append(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Append an ingest batch through a catalog table, created with its database if missing.

    Returns the raw table's rows and the appended ones. The catalog entries last for the
    run only; the table's files stay.
    """
    folder = new_run(spark, "write_append")
    db = f"isobar_{folder.rsplit('-', 1)[-1]}"
    location = f"{folder}/raw_weather"
    ensure_database(spark, db, f"{folder}/catalog")
    ensure_table(spark, f"{db}.raw_weather", W.RAW_SCHEMA, W.DAY, location)
    rows, _ = build_batch(table(spark, root, "api_responses"), as_of)
    append_to_table(conform(rows, W.RAW_SCHEMA, W.REQUIRED_RAW_COLUMNS), f"{db}.raw_weather")
    spark.sql(f"DROP TABLE {db}.raw_weather")
    spark.sql(f"DROP DATABASE {db}")
    return raw(spark, root).unionByName(read_table(spark, location, W.RAW_SCHEMA))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

RAW_TABLE_SQL = "SELECT * FROM raw_weather"
TODAYS_RAW_ROWS_SQL = "SELECT * FROM raw_weather WHERE fecha = '2024-03-31'"
BANDED_RAW_ROWS_SQL = f"SELECT *, {_curated._BAND_SQL} AS categoria_temperatura FROM raw_weather"
NEWEST_PER_KEY_SQL = _curated._newest_sql("TRUE")
ROWS_PER_CITY_SQL = "SELECT ciudad, count(*) AS n_rows FROM raw_weather GROUP BY ciudad"
RAW_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM raw_weather"
TODAYS_UPDATES_SQL = (
    f"SELECT * FROM ({_curated.TODAYS_NEWEST_READINGS_SQL}) s WHERE EXISTS "
    "(SELECT 1 FROM curated_weather c WHERE c.ciudad = s.ciudad AND c.timestamp_hora = s.timestamp_hora)"
)
TODAYS_INSERTS_SQL = (
    f"SELECT * FROM ({_curated.TODAYS_NEWEST_READINGS_SQL}) s WHERE NOT EXISTS "
    "(SELECT 1 FROM curated_weather c WHERE c.ciudad = s.ciudad AND c.timestamp_hora = s.timestamp_hora)"
)
BATCH_ROWS_SQL = _ingest.WEATHER_INGEST_ROWS_SQL
RAW_WITH_BATCH_APPENDED_SQL = f"SELECT * FROM raw_weather UNION ALL SELECT * FROM ({_ingest.WEATHER_INGEST_ROWS_SQL})"
