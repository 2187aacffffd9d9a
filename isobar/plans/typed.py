"""The raw table with real dates and instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import first_instant, parse_day, parse_stamp
from isobar.plans.common import new_run, raw
from isobar.sinks.tables import balanced, read_table


def typed(readings: DataFrame, tz: str = W.TIMEZONE) -> DataFrame:
    """Raw rows with ``fecha`` as a date, ``hora_utc`` and ``cargado_en`` as instants.

    Text that is not exactly of its form, or not a real time from year 1 on, is NULL in that
    column only.
    """
    real_year = lambda column: F.when(~F.startswith(F.col(column), F.lit("0000")), F.col(column))
    return readings.select(
        "ciudad", "latitud", "longitud", "timestamp_hora", first_instant(real_year(W.HOUR), tz).alias("hora_utc"),
        parse_day(real_year(W.DAY)).alias(W.DAY), "hora", *W.MEASURES, parse_stamp(real_year(W.VERSION)).alias("cargado_en"),
    )


def raw_typed_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed raw table, one folder per real date, and return its rows."""
    path, rows = f"{new_run(spark, 'raw_typed_table')}/raw_typed", typed(raw(spark, root))
    balanced(rows, W.DAY).write.partitionBy(W.DAY).parquet(path)
    return read_table(spark, path, rows.schema)


# --- reference SQL (DuckDB dialect) -------------------------------------------------

TYPED_RAW_ROWS_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(timestamp_hora, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:00')
                          THEN try_strptime(timestamp_hora, '%Y-%m-%dT%H:%M') END AS l FROM raw_weather)
SELECT ciudad, latitud, longitud, timestamp_hora,
       CASE WHEN timezone('Europe/Madrid', timezone('Europe/Madrid', l)) = l THEN timezone('Europe/Madrid', l) END AS hora_utc,
       CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(fecha AS DATE) END AS fecha,
       hora, temperatura_c, humedad_pct, temp_aparente_c, precipitacion_mm, velocidad_viento_kmh, dir_viento_grados, codigo_clima,
       CASE WHEN regexp_full_match(cargado_en_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S')) END AS cargado_en
FROM t
"""
