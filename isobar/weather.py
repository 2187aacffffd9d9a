"""The hourly weather preset: column names, schemas, variables, bands and defaults.

Everything else in the library takes keys, columns and labels as arguments; this
module is the one place that knows the weather tables' names, columns and labels.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default places fetched when no location list is given: (city, lat, lon).
DEFAULT_LOCATIONS = [
    ("Madrid", 40.4168, -3.7038),
    ("Barcelona", 41.3851, 2.1734),
    ("Sevilla", 37.3891, -5.9845),
    ("Valencia", 39.4699, -0.3763),
    ("Bilbao", 43.2630, -2.9350),
]

# Hourly variables requested from the forecast API, in request order, and the raw
# column each one fills (same order as in the raw table).
HOURLY_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "wind_speed_10m",
    "wind_direction_10m",
    "weather_code",
]
VARIABLE_COLUMNS = {
    "temperature_2m": "temperatura_c",
    "relative_humidity_2m": "humedad_pct",
    "apparent_temperature": "temp_aparente_c",
    "precipitation": "precipitacion_mm",
    "wind_speed_10m": "velocidad_viento_kmh",
    "wind_direction_10m": "dir_viento_grados",
    "weather_code": "codigo_clima",
}

API_BASE_URL = "https://api.open-meteo.com/v1/forecast"
TIMEZONE = "Europe/Madrid"
WIND_SPEED_UNIT = "kmh"
DAYS_BACK = 1
REQUEST_TIMEOUT_S = 30

# Temperature bands: below 0, [0, 10), [10, 20), [20, 30), everything else (NULL too).
BAND_EDGES = [0.0, 10.0, 20.0, 30.0]
BAND_LABELS = ["Helada", "Fria", "Templada", "Calida", "Muy calida"]

# Reading key, version column and partition column of the raw and curated tables.
KEY = ["ciudad", "timestamp_hora"]
VERSION = "cargado_en_utc"
DAY = "fecha"
CITY = "ciudad"
HOUR = "timestamp_hora"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("ciudad", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("timestamp_hora", T.StringType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("hora", T.LongType()),
        T.StructField("temperatura_c", T.DoubleType()),
        T.StructField("humedad_pct", T.DoubleType()),
        T.StructField("temp_aparente_c", T.DoubleType()),
        T.StructField("precipitacion_mm", T.DoubleType()),
        T.StructField("velocidad_viento_kmh", T.DoubleType()),
        T.StructField("dir_viento_grados", T.DoubleType()),
        T.StructField("codigo_clima", T.LongType()),
        T.StructField("cargado_en_utc", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
MEASURES = RAW_COLUMNS[6:13]
REQUIRED_RAW_COLUMNS = ["ciudad", "timestamp_hora"]

CURATED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("transformado_en", T.TimestampType()),
        T.StructField("categoria_temperatura", T.StringType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# The clock at which the bundled sample tables are current; jobs take it as ``as_of``.
SAMPLE_CLOCK = "2024-03-31 12:00:00"

# Formats of the text time columns.
LOCAL_HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm"
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
