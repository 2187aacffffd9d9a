"""Landed API responses: classification, retries and flattening to typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.payload import decode, element_as, outcome
from isobar.functions.timeops import split_date_hour


def classify(responses: DataFrame, variables: Sequence[str] = tuple(W.HOURLY_VARIABLES)) -> DataFrame:
    """Decode each body once and add ``__p`` (decoded payload), ``outcome`` and ``n_times``."""
    d = responses.withColumn("__p", decode(F.col("body"), variables))
    times = F.col("__p.hourly.time")
    o = outcome(F.col("http_status"), F.col("body"), times)
    return d.withColumn("outcome", o).withColumn(
        "n_times", F.when(F.col("outcome") == "ok", F.array_size(times).cast("bigint"))
    )


def response_outcomes_frame(responses: DataFrame) -> DataFrame:
    c = classify(responses)
    reason = F.when(F.col("outcome").isin("no_response", "http_error"), F.col("error"))
    return c.select("resp_id", "city", "outcome", "n_times", reason.alias("reason"))


def latest_per_request(responses: DataFrame) -> DataFrame:
    """One response per request (city, start_date, end_date): the newest successful
    attempt if any succeeded, else the newest attempt; ties by ``resp_id``."""
    ok_first = F.when(F.col("http_status") == 200, 0).otherwise(1)
    w = Window.partitionBy("city", "start_date", "end_date").orderBy(
        ok_first, F.col("requested_at").desc_nulls_last(), F.col("resp_id").desc_nulls_last()
    )
    return responses.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def flatten(classified: DataFrame, stamp, columns=W.VARIABLE_COLUMNS, schema=W.RAW_SCHEMA) -> DataFrame:
    """Typed raw rows from usable responses: one row per element of ``hourly.time``.

    Each measure is the element at the same position of its array, cast on its own
    (NULL when the array is absent, short, or the element is null or malformed;
    ``3.0`` reads as 3 in integer columns). ``stamp`` is the load stamp column; ``columns``
    maps each variable to its raw column, whose type ``schema`` declares.
    """
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    ok = classified.where(F.col("outcome") == "ok")
    rows = ok.select("city", "lat", "lon", "__p", F.posexplode("__p.hourly.time").alias("pos", "ts"), stamp.alias("__stamp"))
    day, hour = split_date_hour(F.col("ts"))
    measures = [
        element_as(F.col(f"__p.hourly.{v}"), F.col("pos"), types[column]).alias(column) for v, column in columns.items()
    ]
    return rows.select(
        F.col("city").alias("ciudad"),
        F.col("lat").alias("latitud"),
        F.col("lon").alias("longitud"),
        F.col("ts").alias("timestamp_hora"),
        day.alias("fecha"),
        hour.alias("hora"),
        *measures,
        F.col("__stamp").alias("cargado_en_utc"),
    )


def shape_report(classified: DataFrame, variables: Sequence[str] = tuple(W.HOURLY_VARIABLES)) -> DataFrame:
    """Per usable response, requested variables that are missing, shorter or longer than time."""
    ok = classified.where(F.col("outcome") == "ok")
    n = F.array_size(F.col("__p.hourly.time"))

    def listed(pred):
        return F.array_compact(F.array(*[F.when(pred(F.col(f"__p.hourly.{v}")), F.lit(v)) for v in variables]))

    missing = listed(lambda a: a.isNull())
    short = listed(lambda a: a.isNotNull() & (F.array_size(a) < n))
    long_ = listed(lambda a: a.isNotNull() & (F.array_size(a) > n))
    out = ok.select(
        "resp_id", n.cast("bigint").alias("n_time"), missing.alias("missing_vars"), short.alias("short_vars"),
        long_.alias("long_vars"),
    )
    return out.withColumn(
        "ragged", (F.size("missing_vars") + F.size("short_vars") + F.size("long_vars")) > 0
    )


def to_long(responses: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Unpivot usable payloads to (resp_id, pos, time_text, api_name, column_name, value)
    for every variable of ``variable_map`` that the body carries.

    ``hourly`` is decoded as a map of raw JSON text, so any variable works, not just the
    requested ones; the map entries are joined with the variable map (a small,
    fixed dimension) and each array is read at every position of ``time``.
    """
    hourly = F.from_json(F.col("body"), "struct<hourly: map<string, string>>")["hourly"]
    c = classify(responses.select("resp_id", "http_status", "body"), ())
    ok = c.where(F.col("outcome") == "ok").select("resp_id", F.col("__p.hourly.time").alias("time"), hourly.alias("h"))
    entries = ok.select("resp_id", "time", F.explode("h").alias("api_name", "arr_text"))
    vm = variable_map.select("api_name", "column_name").dropDuplicates(["api_name"])
    mapped = entries.join(vm, "api_name").withColumn("arr", F.from_json("arr_text", "array<string>"))
    exploded = mapped.select("resp_id", "api_name", "column_name", "arr", F.posexplode("time").alias("pos", "time_text"))
    return exploded.select(
        "resp_id",
        F.col("pos").cast("bigint").alias("pos"),
        "time_text",
        "api_name",
        "column_name",
        F.get(F.col("arr"), F.col("pos")).try_cast("double").alias("value"),
    )
