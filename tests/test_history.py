"""Version history, forecast skill, anomaly scores, compaction, retention and export."""

from __future__ import annotations

import json

import pytest

from isobar.plans import history as H
from tests.oracle import assert_same, duck_records

CASES = [
    (H.forecast_version_scd, H.READING_VERSION_INTERVALS_SQL),
    (H.forecast_error_by_lead, H.FORECAST_ERROR_BY_LEAD_SQL),
    (H.reading_anomaly_scores, H.READING_ANOMALY_SCORES_SQL),
    (H.raw_compact_dedup, H.DISTINCT_RAW_ROWS_SQL),
    (H.raw_purge_superseded, H.RAW_AFTER_PURGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def test_export_round_trips_to_the_curated_rows(spark, sf01):
    from isobar import weather as W

    docs = H.curated_export_json(spark, sf01).collect()
    back = []
    for d in docs:
        h = json.loads(d.payload)["hourly"]
        assert len(h["time"]) == d.n_hours
        for i, t in enumerate(h["time"]):
            back.append((d.ciudad, t, d.fecha, *[h[v][i] for v in W.HOURLY_VARIABLES]))
    cols = ", ".join(W.VARIABLE_COLUMNS.values())
    want = [tuple(r.values()) for r in duck_records(sf01, f"SELECT ciudad, timestamp_hora, fecha, {cols} FROM curated_weather")]

    def norm(row):
        return tuple(None if v is None else (round(float(v), 9) if isinstance(v, (int, float)) else v) for v in row)

    assert sorted(map(norm, back), key=repr) == sorted(map(norm, want), key=repr)


def test_purge_empties_an_old_day_whose_rows_all_lost(spark, tmp_folder):
    from isobar import weather as W
    from isobar.sinks.tables import read_table

    # Made-up rows: one key stored under two old days; the newer version wins.
    cols = W.RAW_COLUMNS
    base = {c: None for c in cols}
    a = dict(base, ciudad="X", timestamp_hora="2024-03-01T00:00", fecha="2024-03-01", cargado_en_utc="2024-03-01T00:00:00")
    b = dict(base, ciudad="X", timestamp_hora="2024-03-01T00:00", fecha="2024-03-02", cargado_en_utc="2024-03-02T00:00:00")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in (a, b)], W.RAW_SCHEMA)
    root = f"{tmp_folder}/tables"
    df.write.parquet(f"{root}/raw_weather.parquet")
    out = H.raw_purge_superseded(spark, root)
    assert [(r.fecha, r.cargado_en_utc) for r in out.collect()] == [("2024-03-02", "2024-03-02T00:00:00")]


def test_versions_are_shuffled_once(spark, sf001):
    from isobar.plans.common import raw

    plan = H.version_intervals(raw(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_distinct_rows_are_shuffled_once_for_the_write_by_day(spark, sf001):
    from isobar.plans.common import raw

    plan = H.distinct_rows(raw(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
