"""Curated-table jobs: rebuild, upsert, backfill, day replace, full rebuild, time travel,
reconciliation and current conditions.

The curated table holds one row per (ciudad, timestamp_hora): the newest raw version
of that reading, stamped with the run clock (``transformado_en``) and labelled with a
temperature band. It is stored as Parquet partitioned by the local day ``fecha``;
because a reading's day is part of its key, an upsert only rewrites the days its
source touches.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import local_date_text, local_hour_text, to_utc_datetime
from isobar.operators.dedup import latest_per_key
from isobar.operators.merge import assert_unique_keys, merge_actions as merge_actions_frame, upsert
from isobar.plans.common import curate, curated, import_days, labelled, new_run, raw
from isobar.sinks.tables import (
    discard_stage,
    finish_rewrite,
    partition_filter,
    read_table,
    replace_table,
    rewrite_days,
    stage,
)


def today_readings(readings: DataFrame, as_of, tz: str = W.TIMEZONE) -> DataFrame:
    """Raw rows whose local day ``fecha`` is the clock's date in ``tz``.

    Compares text with text, which reaches the Parquet scan as a pushed filter and, on
    a table partitioned by ``fecha``, prunes partitions.
    """
    return readings.where(F.col(W.DAY) == F.lit(local_date_text(as_of, tz)))


def window_days(as_of, days_back: int, tz: str = W.TIMEZONE) -> list[str]:
    """The clock's local date in ``tz`` and the ``days_back`` days before it, as text."""
    last = to_utc_datetime(as_of)
    from zoneinfo import ZoneInfo

    d = last.astimezone(ZoneInfo(tz)).date()
    return [(d - timedelta(days=i)).isoformat() for i in range(days_back, -1, -1)]


def build_rebuild_rows(readings: DataFrame, as_of=None) -> DataFrame:
    """The rows of a rebuilt curated table: today's newest versions, stamped and labelled.

    ``as_of`` is the run's clock, by default now.
    """
    as_of = as_of or datetime.now(timezone.utc)
    return curate(today_readings(readings, as_of), as_of)


def rebuild_table(spark: SparkSession, readings: DataFrame, path: str, as_of=None) -> int:
    """Replace the curated table at ``path`` with today's rows (schema and rows)."""
    return replace_table(spark, build_rebuild_rows(readings, as_of), path, W.CURATED_SCHEMA, W.DAY)


def _touched_days(df: DataFrame) -> list[str]:
    # The distinct partition values of a source: bounded by the number of days, not rows.
    return [r[0] for r in df.select(W.DAY).distinct().collect()]


def matching_partitions(target: DataFrame, source: DataFrame, days: list, keys=tuple(W.KEY)) -> list:
    """Partitions of ``target`` to rewrite for ``source``: its own days plus any
    other day holding one of its keys (a row whose ``fecha`` disagrees with its hour).

    The search outside ``days`` reads only key columns and carries the source's hour
    range as a pushed-down filter, so Parquet statistics skip unrelated row groups.
    """
    lo, hi = source.agg(F.min(W.HOUR), F.max(W.HOUR)).first()
    if lo is None:
        return list(days)
    others = target.where(
        F.col(W.HOUR).between(lo, hi) & ~F.coalesce(partition_filter(W.DAY, days), F.lit(False))
    ).select(*keys, W.DAY)
    if others.isEmpty():
        return list(days)
    stray = others.join(source.select(*keys), list(keys), "left_semi").select(W.DAY).distinct().collect()
    return list(days) + [r[0] for r in stray]


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys=tuple(W.KEY)) -> int:
    """Merge ``source`` (one row per key, curated columns) into the table at ``path``.

    Checks source keys are unique, reads only the target days the source touches (its
    own days and any day already holding one of its keys), stages the merged rows,
    then rewrites exactly those partitions. Every other day's files stay untouched;
    rerunning the same merge gives the same table. Returns the rows written.
    """
    finish_rewrite(spark, path, W.DAY, W.CURATED_SCHEMA)
    assert_unique_keys(source, keys)
    staged_source_path = stage(source, path + "__source", W.DAY)
    src = read_table(spark, staged_source_path, W.CURATED_SCHEMA)
    days = _touched_days(src)
    if not days:
        discard_stage(spark, staged_source_path)
        return 0
    touched = matching_partitions(read_table(spark, path, W.CURATED_SCHEMA), src, days, keys)
    n = merge_days(spark, src, path, touched, keys)
    discard_stage(spark, staged_source_path)
    return n


def merge_days(spark: SparkSession, source: DataFrame, path: str, touched: list, keys=tuple(W.KEY)) -> int:
    """Merge a stored ``source`` into the ``touched`` days of the table at ``path``; returns the rows written.

    ``source`` has one row per key and ``touched`` comes from :func:`matching_partitions`.
    """
    target = read_table(spark, path, W.CURATED_SCHEMA).where(partition_filter(W.DAY, touched))
    merged_path = stage(upsert(target, source, list(keys)), path, W.DAY)
    n = read_table(spark, merged_path, W.CURATED_SCHEMA).count()
    rewrite_days(spark, merged_path, path, W.DAY, touched, W.CURATED_SCHEMA)
    discard_stage(spark, merged_path)
    return n


def replace_day(spark: SparkSession, day_rows: DataFrame, path: str, day: str) -> int:
    """Replace one ``fecha`` partition with ``day_rows``; other days stay untouched.

    An empty result empties the day.
    """
    finish_rewrite(spark, path, W.DAY, W.CURATED_SCHEMA)
    staged_path = stage(day_rows.where(F.col(W.DAY) == day), path, W.DAY)
    n = read_table(spark, staged_path, W.CURATED_SCHEMA).count()
    rewrite_days(spark, staged_path, path, W.DAY, [day], W.CURATED_SCHEMA)
    discard_stage(spark, staged_path)
    return n


def roll_back_loads(spark: SparkSession, raw_path: str, curated_path: str, load_day: str, as_of) -> int:
    """Take back all loads stamped on ``load_day``; returns the curated readings that came from them.

    The curated table is repaired first, from raw rows of other loads: a reading gets its
    newest good version or disappears. Then the faulty rows leave the raw table. Only days
    that hold faulty rows are rewritten, and after a stop a rerun ends with the same tables.
    """
    faulty = F.coalesce(F.col(W.VERSION).startswith(load_day), F.lit(False))
    for path, schema in ((curated_path, W.CURATED_SCHEMA), (raw_path, W.RAW_SCHEMA)):
        finish_rewrite(spark, path, W.DAY, schema)
    target, readings = read_table(spark, curated_path, W.CURATED_SCHEMA), read_table(spark, raw_path, W.RAW_SCHEMA)
    bad = target.where(faulty)
    days, repaired = _touched_days(bad), bad.count()
    if days:
        good = curate(readings.where(~faulty).join(bad.select(*W.KEY), W.KEY, "left_semi"), as_of)
        kept = target.where(partition_filter(W.DAY, days) & ~faulty)
        # A good version may lie on another day than the faulty one, if a row's day disagrees with its hour.
        others = [d for d in _touched_days(good) if d not in days]
        rows = kept.unionByName(target.where(partition_filter(W.DAY, others))).unionByName(good)
        staged = stage(rows, curated_path, W.DAY)
        rewrite_days(spark, staged, curated_path, W.DAY, days + others, W.CURATED_SCHEMA)
        discard_stage(spark, staged)
    days = _touched_days(readings.where(faulty))
    if days:
        staged = stage(readings.where(partition_filter(W.DAY, days) & ~faulty), raw_path, W.DAY)
        rewrite_days(spark, staged, raw_path, W.DAY, days, W.RAW_SCHEMA)
        discard_stage(spark, staged)
    return repaired


# --- jobs of (spark, tables_root) -------------------------------------------------


def curated_rebuild(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Rebuild the curated table from today's (Europe/Madrid) raw rows; earlier days go."""
    folder = new_run(spark, "curated_rebuild")
    path = f"{folder}/curated_weather"
    rebuild_table(spark, raw(spark, root), path, as_of)
    return read_table(spark, path, W.CURATED_SCHEMA)


def _merged(spark: SparkSession, target: DataFrame, source: DataFrame, job: str) -> DataFrame:
    """``target`` after an upsert of ``source``; only the days that change are copied."""
    folder = new_run(spark, job)
    path = f"{folder}/curated_weather"
    source = read_table(spark, stage(source, f"{folder}/source", W.DAY), W.CURATED_SCHEMA)
    assert_unique_keys(source, W.KEY)
    touched = matching_partitions(target, source, _touched_days(source))
    others = import_days(target, path, touched)
    if touched:
        merge_days(spark, source, path, touched)
    return read_table(spark, path, W.CURATED_SCHEMA).unionByName(others)


def curated_upsert(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Merge today's newest raw versions into the curated table by (ciudad, timestamp_hora)."""
    return _merged(spark, curated(spark, root), build_rebuild_rows(raw(spark, root), as_of), "curated_upsert")


def curated_backfill(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK, days_back: int = 3) -> DataFrame:
    """Upsert the newest version of every reading of the last ``days_back`` local days too,
    so late corrections reach the curated table."""
    days = window_days(as_of, days_back)
    source = curate(raw(spark, root).where(F.col(W.DAY).isin(days)), as_of)
    return _merged(spark, curated(spark, root), source, "curated_backfill")


def curated_day_replace(spark: SparkSession, root: str, day: str = "2024-03-25", as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Replace one local day of the curated table with that day's newest raw versions."""
    path = f"{new_run(spark, 'curated_day_replace')}/curated_weather"
    others = import_days(curated(spark, root), path, [day])
    rows = curate(raw(spark, root).where(F.col(W.DAY) == day), as_of)
    replace_day(spark, rows, path, day)
    return read_table(spark, path, W.CURATED_SCHEMA).unionByName(others)


def curated_full_rebuild(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Rebuild the whole curated history: newest version of every reading on every day."""
    folder = new_run(spark, "curated_full_rebuild")
    path = f"{folder}/curated_weather"
    replace_table(spark, curate(raw(spark, root), as_of), path, W.CURATED_SCHEMA, W.DAY)
    return read_table(spark, path, W.CURATED_SCHEMA)


def bad_load_rollback(spark: SparkSession, root: str, load_day: str = "2024-03-30", as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """The curated table after a day of faulty loads was taken back.

    Works on copies of the days that hold faulty rows or other versions of their readings.
    """
    folder = new_run(spark, "bad_load_rollback")
    raw_path, curated_path = f"{folder}/raw_weather", f"{folder}/curated_weather"
    readings, target = raw(spark, root), curated(spark, root)
    bad = target.where(F.col(W.VERSION).startswith(load_day)).select(*W.KEY, W.DAY)
    versions = _touched_days(readings.where(F.col(W.VERSION).startswith(load_day)))
    import_days(readings, raw_path, matching_partitions(readings, bad, versions))
    others = import_days(target, curated_path, {*_touched_days(bad), *_touched_days(readings.join(bad.select(*W.KEY), W.KEY, "left_semi"))})
    roll_back_loads(spark, raw_path, curated_path, load_day, as_of)
    return read_table(spark, curated_path, W.CURATED_SCHEMA).unionByName(others)


def curated_as_of_load_time(spark: SparkSession, root: str, cutoff: str = "2024-03-20T00:00:00") -> DataFrame:
    """Time travel: every reading as it stood at ``cutoff``, from versions loaded by then."""
    r = raw(spark, root).where(F.col(W.VERSION).isNotNull() & (F.col(W.VERSION) <= F.lit(cutoff)))
    return labelled(latest_per_key(r, W.KEY, W.VERSION))


def current_conditions(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK, tz: str = W.TIMEZONE) -> DataFrame:
    """Per city, its latest local hour not after the clock, from that hour's newest load."""
    hour = local_hour_text(as_of, tz)
    r = raw(spark, root).where(F.col(W.HOUR) <= F.lit(hour))
    order_cols = [c for c in W.RAW_COLUMNS if c not in (W.CITY, W.HOUR, W.VERSION)]
    from pyspark.sql import Window

    w = Window.partitionBy(W.CITY).orderBy(
        F.col(W.HOUR).desc(), F.col(W.VERSION).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order_cols]
    )
    newest = r.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
    return labelled(newest)


def key_stamps(readings: DataFrame) -> DataFrame:
    """Per reading key, its greatest non-NULL load stamp (NULL if it has none)."""
    return readings.groupBy(*W.KEY).agg(F.max(W.VERSION).alias("raw_stamp"))


def curated_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compare curated rows with the newest raw version of every key.

    Status per key: missing (not curated), orphan (no raw row), in_sync, stale (raw is
    newer) or ahead.
    """
    rs = key_stamps(raw(spark, root)).withColumn("__in_raw", F.lit(True))
    cs = curated(spark, root).select(*W.KEY, F.col(W.VERSION).alias("curated_stamp"), F.lit(True).alias("__in_cur"))
    j = rs.join(cs, W.KEY, "full_outer")
    status = (
        F.when(F.col("__in_cur").isNull(), F.lit("missing"))
        .when(F.col("__in_raw").isNull(), F.lit("orphan"))
        .when(F.col("curated_stamp").eqNullSafe(F.col("raw_stamp")), F.lit("in_sync"))
        .when(
            F.col("raw_stamp").isNotNull() & (F.col("curated_stamp").isNull() | (F.col("raw_stamp") > F.col("curated_stamp"))),
            F.lit("stale"),
        )
        .otherwise(F.lit("ahead"))
    )
    return j.select(
        *W.KEY, F.substring(W.HOUR, 1, 10).alias("fecha"), "curated_stamp", "raw_stamp", status.alias("status")
    )


def merge_actions(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """Preview today's upsert per key: update, insert or keep, and older-over-newer updates."""
    src = key_stamps(today_readings(raw(spark, root), as_of))
    tgt = curated(spark, root).select(*W.KEY, W.VERSION)
    return merge_actions_frame(tgt, src, W.KEY, W.VERSION, "raw_stamp")


# --- reference SQL (DuckDB dialect) stating what the jobs above return ----------------

_RAW_COLS = (
    "ciudad, latitud, longitud, timestamp_hora, fecha, hora, temperatura_c, humedad_pct, "
    "temp_aparente_c, precipitacion_mm, velocidad_viento_kmh, dir_viento_grados, codigo_clima, cargado_en_utc"
)
# Newest version first, NULL stamps last, ties broken by the remaining columns.
_NEWEST_FIRST = (
    "cargado_en_utc DESC NULLS LAST, latitud ASC NULLS LAST, longitud ASC NULLS LAST, fecha ASC NULLS LAST, "
    "hora ASC NULLS LAST, temperatura_c ASC NULLS LAST, humedad_pct ASC NULLS LAST, "
    "temp_aparente_c ASC NULLS LAST, precipitacion_mm ASC NULLS LAST, velocidad_viento_kmh ASC NULLS LAST, "
    "dir_viento_grados ASC NULLS LAST, codigo_clima ASC NULLS LAST"
)
_BAND_SQL = (
    "CASE WHEN temperatura_c < 0 THEN 'Helada' WHEN temperatura_c < 10 THEN 'Fria' "
    "WHEN temperatura_c < 20 THEN 'Templada' WHEN temperatura_c < 30 THEN 'Calida' ELSE 'Muy calida' END"
)


def _newest_sql(where: str) -> str:
    return (
        f"SELECT {_RAW_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY ciudad, timestamp_hora "
        f"ORDER BY {_NEWEST_FIRST}) AS rn FROM raw_weather WHERE {where}) WHERE rn = 1"
    )


def _curated_sql(where: str) -> str:
    return (
        f"SELECT {_RAW_COLS}, TIMESTAMP '2024-03-31 12:00:00' AS transformado_en, {_BAND_SQL} AS categoria_temperatura "
        f"FROM ({_newest_sql(where)})"
    )


def _upsert_sql(source_sql: str) -> str:
    return (
        f"WITH s AS ({source_sql}) "
        "SELECT * FROM curated_weather c WHERE NOT EXISTS "
        "(SELECT 1 FROM s WHERE s.ciudad = c.ciudad AND s.timestamp_hora = c.timestamp_hora) "
        "UNION ALL SELECT * FROM s"
    )


TODAYS_NEWEST_READINGS_SQL = _curated_sql("fecha = '2024-03-31'")
ALL_NEWEST_READINGS_SQL = _curated_sql("TRUE")
TODAY_MERGED_INTO_CURATED_SQL = _upsert_sql(TODAYS_NEWEST_READINGS_SQL)
LAST_FOUR_DAYS_MERGED_INTO_CURATED_SQL = _upsert_sql(
    _curated_sql("fecha IN ('2024-03-28', '2024-03-29', '2024-03-30', '2024-03-31')")
)
CURATED_WITH_DAY_REPLACED_SQL = (
    "SELECT * FROM curated_weather WHERE fecha IS DISTINCT FROM '2024-03-25' "
    f"UNION ALL {_curated_sql(chr(39) + '2024-03-25' + chr(39) + ' = fecha')}"
)
READINGS_AS_LOADED_BY_CUTOFF_SQL = (
    f"SELECT {_RAW_COLS}, {_BAND_SQL} AS categoria_temperatura FROM "
    f"({_newest_sql(chr(39) + '2024-03-20T00:00:00' + chr(39) + ' >= cargado_en_utc')})"
)
CURATED_RECONCILIATION_SQL = """
WITH r AS (SELECT ciudad, timestamp_hora, max(cargado_en_utc) AS raw_stamp, true AS in_raw
           FROM raw_weather GROUP BY ciudad, timestamp_hora),
     c AS (SELECT ciudad, timestamp_hora, cargado_en_utc AS curated_stamp, true AS in_cur FROM curated_weather)
SELECT coalesce(r.ciudad, c.ciudad) AS ciudad, coalesce(r.timestamp_hora, c.timestamp_hora) AS timestamp_hora,
       substr(coalesce(r.timestamp_hora, c.timestamp_hora), 1, 10) AS fecha, curated_stamp, raw_stamp,
       CASE WHEN in_cur IS NULL THEN 'missing'
            WHEN in_raw IS NULL THEN 'orphan'
            WHEN curated_stamp IS NOT DISTINCT FROM raw_stamp THEN 'in_sync'
            WHEN raw_stamp > curated_stamp OR (raw_stamp IS NOT NULL AND curated_stamp IS NULL) THEN 'stale'
            ELSE 'ahead' END AS status
FROM r FULL OUTER JOIN c ON r.ciudad = c.ciudad AND r.timestamp_hora = c.timestamp_hora
"""
TODAYS_MERGE_ACTIONS_SQL = """
WITH s AS (SELECT ciudad, timestamp_hora, max(cargado_en_utc) AS new_stamp, true AS in_s
           FROM raw_weather WHERE fecha = '2024-03-31' GROUP BY ciudad, timestamp_hora),
     t AS (SELECT ciudad, timestamp_hora, cargado_en_utc AS old_stamp, true AS in_t FROM curated_weather)
SELECT coalesce(t.ciudad, s.ciudad) AS ciudad, coalesce(t.timestamp_hora, s.timestamp_hora) AS timestamp_hora,
       CASE WHEN in_s AND in_t THEN 'update' WHEN in_s THEN 'insert' ELSE 'keep' END AS action,
       old_stamp, new_stamp,
       coalesce(old_stamp IS NOT NULL AND new_stamp IS NOT NULL AND new_stamp < old_stamp, false) AS older_source
FROM t FULL OUTER JOIN s ON t.ciudad = s.ciudad AND t.timestamp_hora = s.timestamp_hora
"""
CURRENT_CONDITIONS_SQL = (
    f"SELECT {_RAW_COLS}, {_BAND_SQL} AS categoria_temperatura FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY ciudad ORDER BY timestamp_hora DESC, {_NEWEST_FIRST}) AS rn FROM raw_weather "
    "WHERE timestamp_hora <= '2024-03-31T14:00') WHERE rn = 1"
)
CURATED_AFTER_ROLLBACK_SQL = (
    f"WITH s AS ({_curated_sql('cargado_en_utc IS NULL OR NOT starts_with(cargado_en_utc, ' + chr(39) + '2024-03-30' + chr(39) + ')')}), "
    "bad AS (SELECT * FROM curated_weather WHERE starts_with(cargado_en_utc, '2024-03-30')) "
    "SELECT * FROM curated_weather WHERE cargado_en_utc IS NULL OR NOT starts_with(cargado_en_utc, '2024-03-30') "
    "UNION ALL SELECT * FROM s WHERE EXISTS (SELECT 1 FROM bad WHERE bad.ciudad = s.ciudad AND bad.timestamp_hora = s.timestamp_hora)"
)
