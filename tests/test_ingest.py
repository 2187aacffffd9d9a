"""Ingest: response classification, flattening, loads and restarts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from isobar import weather as W
from isobar.sinks.tables import read_table


def _usable(body, status):
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("hourly"), dict):
        return None
    t = doc["hourly"].get("time")
    return doc["hourly"] if isinstance(t, list) and t else None


def test_null_key_rejects_the_batch(spark, sf001, tmp_folder):
    from isobar.sinks.tables import conform, stage

    # Made-up batch row with a missing city.
    bad = spark.createDataFrame([(None, "2024-03-31T01:00")], "ciudad string, timestamp_hora string")
    for c in W.RAW_COLUMNS[2:]:
        bad = bad.withColumn(c, F.lit(None))
    with pytest.raises(Exception):
        stage(conform(bad, W.RAW_SCHEMA, W.REQUIRED_RAW_COLUMNS), os.path.join(tmp_folder, "b"))
