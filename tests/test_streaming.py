"""Streaming jobs: final sink content against batch references, in one and many batches."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.plans.common import curated, raw
from isobar.sources.responses import response_outcomes_frame
from isobar.streaming import jobs as S
from isobar.streaming.common import read_stream, run_available
from tests.oracle import assert_same

CASES = [
    (S.stream_ingest_responses, S.STREAM_INGEST_ROWS_SQL),
    (S.stream_raw_dedup, S.DISTINCT_RAW_ROWS_SQL),
    (S.stream_load_counts_hourly, S.HOURLY_LOAD_COUNTS_SQL),
    (S.stream_load_sessions, S.LOAD_SESSIONS_SQL),
    (S.stream_frost_alerts, S.FROST_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def _landing(spark, df, folder, parts=6, seed=5):
    """Split rows into shuffled files so a stream sees them in several out-of-order batches."""
    chunks = df.randomSplit([1.0] * parts, seed=seed)
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, j in enumerate(order):
        chunks[j].coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return folder


def test_each_response_is_ingested_or_set_aside_once(spark, sf001, tmp_folder):
    responses = spark.read.schema(S.API_RESPONSES_SCHEMA).parquet(f"{sf001}/api_responses.parquet")
    land = _landing(spark, responses, os.path.join(tmp_folder, "land"))
    src = read_stream(spark, f"{land}/*/*.parquet", S.API_RESPONSES_SCHEMA, max_files_per_trigger=1)
    sink, aside = os.path.join(tmp_folder, "raw"), os.path.join(tmp_folder, "aside")
    run_available(S.ingest_stream(spark, src, sink, aside, os.path.join(tmp_folder, "ck")))
    assert_same(spark.read.schema(W.RAW_SCHEMA).parquet(sink).select(*W.RAW_COLUMNS), sf001, S.STREAM_INGEST_ROWS_SQL)
    outcomes = response_outcomes_frame(responses).where("outcome <> 'ok'").select("resp_id", "outcome")
    assert sorted(spark.read.parquet(aside).select("resp_id", "outcome").collect()) == sorted(outcomes.collect())


def _newest_stamps(df):
    return {(r.ciudad, r.timestamp_hora): r.m for r in df.groupBy("ciudad", "timestamp_hora").agg(F.max("cargado_en_utc").alias("m")).collect()}


def test_latest_per_key_over_out_of_order_batches(spark, sf001, tmp_folder):
    r = raw(spark, sf001)
    land = _landing(spark, r, os.path.join(tmp_folder, "land"))
    src = read_stream(spark, f"{land}/*/*.parquet", W.RAW_SCHEMA, max_files_per_trigger=1)
    state = os.path.join(tmp_folder, "state")
    run_available(S.latest_per_key_stream(spark, src, state, os.path.join(tmp_folder, "ck")))
    from isobar.sinks.tables import read_table

    got = read_table(spark, state, S.STATE_SCHEMA)
    assert got.count() == r.select("ciudad", "timestamp_hora").distinct().count()
    got_stamps = {(x.ciudad, x.timestamp_hora): x.cargado_en_utc for x in got.collect()}
    assert got_stamps == _newest_stamps(r)
    bad = got.where(F.col("categoria_temperatura") != F.coalesce(
        F.when(F.col("temperatura_c") < 0, "Helada").when(F.col("temperatura_c") < 10, "Fria")
        .when(F.col("temperatura_c") < 20, "Templada").when(F.col("temperatura_c") < 30, "Calida"), F.lit("Muy calida")))
    assert bad.count() == 0


def test_stream_latest_per_key_job(spark, sf01):
    got = S.stream_latest_per_key(spark, sf01)
    r = raw(spark, sf01)
    assert {(x.ciudad, x.timestamp_hora): x.cargado_en_utc for x in got.collect()} == _newest_stamps(r)


def test_curated_upsert_stream_keeps_newest_version(spark, sf001, tmp_folder):
    r = raw(spark, sf001)
    cur = curated(spark, sf001)
    path = os.path.join(tmp_folder, "cur")
    cur.write.partitionBy("fecha").parquet(path)
    land = _landing(spark, r, os.path.join(tmp_folder, "land"), parts=4)
    src = read_stream(spark, f"{land}/*/*.parquet", W.RAW_SCHEMA, max_files_per_trigger=1)
    run_available(S.curated_upsert_stream(spark, src, path, os.path.join(tmp_folder, "ck")))
    from isobar.sinks.tables import read_table

    got = read_table(spark, path, W.CURATED_SCHEMA)
    both = r.select("ciudad", "timestamp_hora", "cargado_en_utc").unionByName(cur.select("ciudad", "timestamp_hora", "cargado_en_utc"))
    assert got.count() == both.select("ciudad", "timestamp_hora").distinct().count()
    assert {(x.ciudad, x.timestamp_hora): x.cargado_en_utc for x in got.collect()} == _newest_stamps(both)
    # target rows that were not beaten stay exactly as they were
    beaten = cur.alias("c").join(r.alias("r"), ["ciudad", "timestamp_hora"]).where(
        F.col("r.cargado_en_utc") > F.coalesce(F.col("c.cargado_en_utc"), F.lit(""))
    ).select("ciudad", "timestamp_hora").distinct()
    unbeaten = cur.join(beaten, ["ciudad", "timestamp_hora"], "left_anti").select(*got.columns)
    assert unbeaten.count() > 0
    assert unbeaten.exceptAll(got).count() == 0


def test_stream_curated_upsert_job(spark, sf01):
    got = S.stream_curated_upsert(spark, sf01)
    both = raw(spark, sf01).select("ciudad", "timestamp_hora", "cargado_en_utc").unionByName(
        curated(spark, sf01).select("ciudad", "timestamp_hora", "cargado_en_utc"))
    assert {(x.ciudad, x.timestamp_hora): x.cargado_en_utc for x in got.collect()} == _newest_stamps(both)


def test_counts_and_sessions_over_many_batches(spark, sf001, tmp_folder):
    r = raw(spark, sf001)
    land = _landing(spark, r, os.path.join(tmp_folder, "land"))
    src = read_stream(spark, f"{land}/*/*.parquet", W.RAW_SCHEMA, max_files_per_trigger=1)
    run_available(S.load_counts_stream(src, os.path.join(tmp_folder, "c"), os.path.join(tmp_folder, "ck1")))
    from isobar.streaming.common import latest_updates, read_partials

    counts = latest_updates(spark, os.path.join(tmp_folder, "c"), S.COUNTS_SCHEMA, ["ciudad", "window_start"])
    assert_same(counts, sf001, S.HOURLY_LOAD_COUNTS_SQL)
    src = read_stream(spark, f"{land}/*/*.parquet", W.RAW_SCHEMA, max_files_per_trigger=1)
    run_available(S.load_times_stream(src, os.path.join(tmp_folder, "l"), os.path.join(tmp_folder, "ck2")))
    sessions = S.sessions_from_loads(read_partials(spark, os.path.join(tmp_folder, "l"), S.LOAD_TIMES_SCHEMA))
    assert_same(sessions, sf001, S.LOAD_SESSIONS_SQL)


def test_dedup_over_many_batches_passes_each_row_once(spark, sf001, tmp_folder):
    r = raw(spark, sf001)
    land = _landing(spark, r.unionByName(r), os.path.join(tmp_folder, "land"), parts=4)
    src = read_stream(spark, f"{land}/*/*.parquet", W.RAW_SCHEMA, max_files_per_trigger=1)
    sink = os.path.join(tmp_folder, "sink")
    run_available(S.dedup_stream(src, sink, os.path.join(tmp_folder, "ck")))
    assert_same(spark.read.schema(S.PASSED_SCHEMA).parquet(sink).drop("batch_id"), sf001, S.DISTINCT_RAW_ROWS_SQL)


def test_a_batch_is_staged_once_and_keeps_the_newest_of_its_rows(spark, tmp_folder, monkeypatch):
    # Made-up rows: three versions of one reading, in two batches.
    rows = [dict.fromkeys(W.RAW_COLUMNS) | {"ciudad": "X", "timestamp_hora": "2024-03-01T00:00", "fecha": "2024-03-01",
            "cargado_en_utc": f"2024-03-0{n}T00:00:00", "temperatura_c": float(n)} for n in (1, 3, 2)]
    schema = S.LATEST_SCHEMA
    frame = lambda some: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in some], schema)
    staged, stage = [], S.stage
    monkeypatch.setattr(S, "stage", lambda *a, **b: staged.append(a[1]) or stage(*a, **b))
    for some in (rows[:2], rows[2:]):
        S.upsert_batch_guarded(spark, frame(some), f"{tmp_folder}/t", schema, W.DAY)
    assert len(staged) == 2
    assert [r.temperatura_c for r in spark.read.parquet(f"{tmp_folder}/t").collect()] == [3.0]


def test_staged_days_are_written_back_without_a_shuffle(spark, sf001, tmp_folder, monkeypatch):
    from isobar.sinks import tables

    r, path = raw(spark, sf001), f"{tmp_folder}/t"
    staged = tables.stage(r, path, W.DAY)
    monkeypatch.setattr(tables, "balanced", lambda *a: pytest.fail("gathered again"))
    tables.rewrite_days(spark, staged, path, W.DAY, [x[0] for x in r.select(W.DAY).distinct().collect()], W.RAW_SCHEMA)
    assert tables.read_table(spark, path, W.RAW_SCHEMA).exceptAll(r).isEmpty()


def test_fresh_rows_are_found_in_one_shuffle(spark, sf001):
    r = raw(spark, sf001)
    passed = r.where("hora < 12")
    fresh = S.fresh_rows(r, passed)
    assert fresh._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(repr, fresh.collect())) == sorted(map(repr, r.subtract(passed).collect()))
