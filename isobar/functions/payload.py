"""Decoding landed API response bodies.

A usable body is a JSON object whose ``hourly`` object holds a non-empty ``time``
array and one array per variable at the same positions. Every variable is decoded as
``array<string>`` and each element cast on its own, so one malformed cell (a string,
``3.0`` in an integer column) becomes NULL instead of nulling its whole array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTCOMES = ["no_response", "http_error", "invalid_json", "empty", "ok"]


def payload_schema(variables: Sequence[str]) -> T.StructType:
    """``struct<hourly: struct<time: array<string>, <var>: array<string>, ...>>``."""
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(v, T.ArrayType(T.StringType())) for v in variables]
    return T.StructType([T.StructField("hourly", T.StructType(fields))])


def decode(body: Column, variables: Sequence[str]) -> Column:
    """Parse ``body`` under the declared payload schema (one JSON pass)."""
    return F.from_json(body, payload_schema(variables))


def is_json_object(body: Column) -> Column:
    """True when ``body`` is a JSON object; ``json_object_keys`` is NULL for anything else."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def outcome(status: Column, body: Column, times: Column) -> Column:
    """Classify one response, first match wins: no_response, http_error, invalid_json, empty, ok.

    ``times`` is the decoded ``hourly.time`` array (NULL when missing or not an array).
    """
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(body.isNull() | ~is_json_object(body), F.lit("invalid_json"))
        .when(F.coalesce(F.array_size(times), F.lit(0)) <= 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def element_as(arr: Column, pos: Column, spark_type: str) -> Column:
    """Zero-based element ``pos`` of a text array cast to ``spark_type``; NULL past the end.

    Integer columns go through double first, so ``3.0`` reads as 3.
    """
    text = F.get(arr, pos)
    if spark_type in ("bigint", "long", "int", "integer"):
        return text.try_cast("double").try_cast("bigint")
    return text.try_cast(spark_type)
