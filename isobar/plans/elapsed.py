"""Elapsed-time jobs: the scheduled task's "time since diff_date", applied to whole
columns - every trigger run, every raw row's load stamp, every city's last load.

The computation is pure column arithmetic on microseconds (no Python UDF): days are
rounded down and the remainder is never negative, so a moment one second after the
clock is -1 days, 23:59:59.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import clock, duration_parts, iso_utc_text, parse_stamp, parse_trigger_date
from isobar.plans.common import new_run, raw, table
from isobar.sinks.tables import write_quarantine

DEFAULT_DIFF_DATE = "1970-01-01 00:00:00"
PARTS = ["dias", "horas", "minutos", "segundos"]


def diff_date_param(params: Column, default: str = DEFAULT_DIFF_DATE) -> tuple[Column, Column]:
    """``(source, raw)`` of a run's ``diff_date`` parameter.

    ``source`` is ``default`` (no params, key absent or JSON null), ``param`` (a JSON
    string) or ``bad_type`` (any other JSON value, or params that are not a JSON
    object). ``raw`` is the string, the default, or NULL for ``bad_type``. JSON types
    come from Spark's VARIANT parser, so a number is never mistaken for a string.
    """
    v = F.try_parse_json(params)
    d = F.try_variant_get(v, "$.diff_date", "variant")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    absent = params.isNull() | (is_object & (d.isNull() | F.is_variant_null(d)))
    is_string = is_object & F.coalesce(F.schema_of_variant(d) == "STRING", F.lit(False))
    source = F.when(absent, F.lit("default")).when(is_string, F.lit("param")).otherwise(F.lit("bad_type"))
    raw_text = (
        F.when(absent, F.lit(default)).when(is_string, F.try_variant_get(v, "$.diff_date", "string"))
    )
    return source, raw_text


def trigger_diff_dates(runs: DataFrame) -> DataFrame:
    """Per trigger run: ``source``, ``raw`` and the parsed UTC instant ``parsed``."""
    source, raw_text = diff_date_param(F.col("params"))
    return runs.select("run_id", source.alias("source"), raw_text.alias("raw")).withColumn(
        "parsed", parse_trigger_date(F.col("raw"))
    )


def diff_date_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check every run's diff_date before the task runs; quarantine runs it would fail on."""
    folder = new_run(spark, "diff_date_validation")
    checked = trigger_diff_dates(table(spark, root, "trigger_runs")).withColumn(
        "valid", F.col("parsed").isNotNull()
    )
    write_quarantine(checked.where(~F.col("valid")), f"{folder}/trigger_quarantine")
    return checked.select("run_id", "source", "raw", "parsed", "valid")


def elapsed_columns(ts: Column, now: Column) -> list[Column]:
    parts = duration_parts(ts, now)
    return [parts[p].alias(p) for p in PARTS]


def elapsed_since_trigger(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Per trigger run: time from its diff_date (default 1970-01-01) to the clock."""
    folder = new_run(spark, "elapsed_since_trigger")
    now = clock(as_of)
    d = trigger_diff_dates(table(spark, root, "trigger_runs"))
    ok = F.col("parsed").isNotNull()
    out = d.select(
        "run_id",
        ok.alias("valid"),
        F.when(ok, iso_utc_text(F.col("parsed"))).alias("diff_date"),
        F.when(ok, iso_utc_text(now)).alias("ahora_utc"),
        *[F.when(ok, c).alias(p) for c, p in zip(elapsed_columns(F.col("parsed"), now), PARTS)],
        "source",
        "raw",
    )
    write_quarantine(out.where(~F.col("valid")).select("run_id", "source", "raw"), f"{folder}/trigger_quarantine")
    return out.drop("source", "raw")


def elapsed_or_fail(runs: DataFrame, as_of=None) -> DataFrame:
    """Per trigger run the time since its diff_date, or an error that names the first unreadable one.

    For runs that must not go on with a gap in their results. A ``diff_date`` that is not a
    string is unreadable too and named by its parameters.
    """
    source, raw_text = diff_date_param(F.col("params"))
    named = F.when(source == "bad_type", F.col("params")).otherwise(raw_text)
    read = runs.select("run_id", parse_trigger_date(named, strict=True).alias("ts"))
    now = clock(as_of)
    return read.select("run_id", iso_utc_text(F.col("ts")).alias("diff_date"), iso_utc_text(now).alias("ahora_utc"), *elapsed_columns(F.col("ts"), now))


def elapsed_since_strict(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Elapsed time of every run that is left once unreadable ones are quarantined.

    Should one slip through, the job stops with an error that names its value.
    """
    accepted = diff_date_validation(spark, root).where("valid").select("run_id")
    return elapsed_or_fail(table(spark, root, "trigger_runs").join(accepted, "run_id", "left_semi"), as_of)


def row_age(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Age of every raw row's load stamp at the clock, in days, hours, minutes, seconds."""
    stamp = parse_stamp(F.col(W.VERSION))
    return raw(spark, root).select(
        "ciudad", "timestamp_hora", W.VERSION, *elapsed_columns(stamp, clock(as_of))
    )


def freshness_per_city(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Per city, its most recent well-formed load stamp and how long before the clock it was."""
    r = raw(spark, root)
    usable = F.when(parse_stamp(F.col(W.VERSION)).isNotNull(), F.col(W.VERSION))
    last = r.groupBy("ciudad").agg(F.max(usable).alias("last_load"))
    return last.select("ciudad", "last_load", *elapsed_columns(parse_stamp(F.col("last_load")), clock(as_of)))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

# Age at 2024-03-31 12:00:00 UTC of a well-formed stamp column ``s``: floor days and a
# non-negative remainder split into hours, minutes and seconds.
_AGE = """
  CASE WHEN ok THEN CAST(floor(u / 86400) AS BIGINT) END AS dias,
  CASE WHEN ok THEN CAST(floor(((u % 86400) + 86400) % 86400 / 3600) AS BIGINT) END AS horas,
  CASE WHEN ok THEN CAST(floor(((((u % 86400) + 86400) % 86400) % 3600) / 60) AS BIGINT) END AS minutos,
  CASE WHEN ok THEN CAST(((((u % 86400) + 86400) % 86400) % 60) AS BIGINT) END AS segundos
"""
_STAMP_OK = (
    "coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false)"
)
_U = "(epoch(TIMESTAMP '2024-03-31 12:00:00') - epoch(try_strptime({c}, '%Y-%m-%dT%H:%M:%S')))"

ROW_AGE_SQL = f"""
SELECT ciudad, timestamp_hora, cargado_en_utc, {_AGE}
FROM (SELECT *, {_STAMP_OK.format(c='cargado_en_utc')} AS ok, {_U.format(c='cargado_en_utc')} AS u FROM raw_weather)
"""
FRESHNESS_PER_CITY_SQL = f"""
SELECT ciudad, last_load, {_AGE}
FROM (SELECT ciudad, last_load, last_load IS NOT NULL AS ok, {_U.format(c='last_load')} AS u
      FROM (SELECT ciudad, max(CASE WHEN {_STAMP_OK.format(c='cargado_en_utc')} THEN cargado_en_utc END) AS last_load
            FROM raw_weather GROUP BY ciudad))
"""
READABLE_TRIGGER_DATES_SQL = """
SELECT run_id FROM (
  SELECT run_id, CASE WHEN params IS NULL OR coalesce(json_type(params, '$.diff_date'), 'NULL') = 'NULL' THEN '1970-01-01'
                      WHEN json_type(params, '$.diff_date') = 'VARCHAR' THEN json_extract_string(params, '$.diff_date') END AS d
  FROM trigger_runs)
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?') AND d NOT LIKE '0000%'
  AND coalesce(try_strptime(regexp_replace(d, ' +', ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%Y-%m-%d')) IS NOT NULL
"""
