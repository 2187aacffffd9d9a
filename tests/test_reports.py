"""Curated-table reports against their reference SQL."""

from __future__ import annotations

import pytest

from isobar.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.daily_city_summary, R.DAILY_CITY_SUMMARY_SQL),
    (R.band_counts_per_day, R.BAND_COUNTS_PER_DAY_SQL),
    (R.hourly_profile, R.HOURLY_PROFILE_SQL),
    (R.weather_code_counts, R.WEATHER_CODE_COUNTS_SQL),
    (R.wind_sector_counts, R.WIND_SECTOR_COUNTS_SQL),
    (R.day_over_day_change, R.DAY_OVER_DAY_CHANGE_SQL),
    (R.hottest_cities_per_day, R.HOTTEST_CITIES_PER_DAY_SQL),
    (R.rolling_24h_stats, R.ROLLING_24H_STATS_SQL),
    (R.rain_episodes, R.RAIN_EPISODES_SQL),
    (R.frost_spells, R.FROST_SPELLS_SQL),
    (R.temperature_gap_fill, R.TEMPERATURE_GAP_FILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def test_episodes_chain_across_the_spring_forward_gap(spark):
    # Made-up readings for one place around the 2024 clock change in Madrid.
    from pyspark.sql import functions as F

    from isobar.plans import reports

    rows = [("X", "2024-03-31T00:00", 1.0), ("X", "2024-03-31T01:00", 1.0), ("X", "2024-03-31T03:00", 2.0),
            ("X", "2024-03-31T05:00", 1.0)]
    df = spark.createDataFrame(rows, "ciudad string, timestamp_hora string, precipitacion_mm double")
    wet = reports._with_instant(df).where(F.col("precipitacion_mm") > 0)
    got = sorted(tuple(r) for r in reports._episodes(wet, "precipitacion_mm", "total_mm", F.sum).collect())
    assert got == [("X", "2024-03-31T00:00", "2024-03-31T03:00", 3, 4.0), ("X", "2024-03-31T05:00", "2024-03-31T05:00", 1, 1.0)]


def test_bucketed_sessions_equal_single_pass_sessions(spark):
    import random

    from pyspark.sql import functions as F

    from isobar.operators.islands import bucketed_gap_sessions, gap_sessions

    rnd = random.Random(9)
    # Made-up load times: bursts, long gaps and sessions crossing bucket edges.
    pts, t = [], 0
    for _ in range(400):
        t += rnd.choice([60, 600, 1790, 1800, 1801, 5000, 86_000])
        pts.append((rnd.choice(["a", "b"]), t))
    df = spark.createDataFrame(list(set(pts)), "s string, t long")
    one = gap_sessions(df, ["s"], F.col("t"), 1800).select("s", "t", "__session")
    two = bucketed_gap_sessions(df, ["s"], "t", 1800, bucket_seconds=3600).select("s", "t", "__session")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
