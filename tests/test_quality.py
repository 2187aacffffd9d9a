"""Raw-table quality reports: reference SQL where exact, error bounds where approximate."""

from __future__ import annotations

import math

import pytest

from isobar.operators.sampling import bernoulli_sample_with_floor
from isobar.plans import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.rows_per_city_day, Q.ROWS_PER_CITY_DAY_SQL),
    (Q.version_history, Q.VERSION_HISTORY_SQL),
    (Q.null_rate_per_variable, Q.NULL_RATE_PER_VARIABLE_SQL),
    (Q.duplicate_load_detection, Q.DUPLICATE_LOAD_DETECTION_SQL),
    (Q.load_batches, Q.LOAD_BATCHES_SQL),
    (Q.approx_top_cities_by_rows, Q.TOP_CITIES_BY_ROWS_SQL),
    (Q.tied_versions_report, Q.TIED_VERSIONS_REPORT_SQL),
    (Q.raw_consistency_check, Q.RAW_CONSISTENCY_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_distinct_counts_are_exact(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    got = {r.fecha: (r.keys_est, r.cities_est) for r in Q.approx_distinct_keys_per_day(spark, root).collect()}
    exact = duck(root, "SELECT fecha, count(DISTINCT (ciudad, timestamp_hora)) k, count(DISTINCT ciudad) c "
                       "FROM raw_weather WHERE fecha IS NOT NULL GROUP BY fecha")
    assert set(got) == set(exact.fecha)
    for rec in exact.itertuples():
        for est, true in zip(got[rec.fecha], (rec.k, rec.c)):
            assert est == true if true <= 100 else abs(est - true) <= 0.05 * true


def test_quantiles_within_rank_error(spark, sf01):
    df = Q.approx_temperature_quantiles(spark, sf01)
    vals = duck(sf01, "SELECT ciudad, list_sort(list(temperatura_c)) v FROM curated_weather "
                      "WHERE temperatura_c IS NOT NULL GROUP BY ciudad")
    by_city = {r.ciudad: list(r.v) for r in vals.itertuples()}
    rows = df.collect()
    assert {r.ciudad for r in rows} == set(by_city)
    for r in rows:
        v = by_city[r.ciudad]
        n = len(v)
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_sample_is_reproducible_and_covers_every_city(spark, sf01):
    a = Q.stratified_sample_per_city(spark, sf01)
    b = Q.stratified_sample_per_city(spark.newSession(), sf01)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    from isobar.plans.common import raw

    r = raw(spark, sf01)
    assert a.select("ciudad").distinct().count() == r.select("ciudad").distinct().count()
    # each sampled row occurs at most as often as in the table
    assert a.exceptAll(r).count() == 0
    n = r.count()
    assert abs(a.count() - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + r.select("ciudad").distinct().count()


def test_missing_hours_matches_reference_sql(spark, any_root):
    assert_same(Q.missing_hours_report(spark, any_root), any_root, Q.MISSING_HOURS_SQL)


def test_spring_forward_day_expects_23_hours(spark):
    days = spark.createDataFrame([("2024-03-31",), ("2024-03-30",), ("2024-10-27",)], "fecha string")
    got = {}
    for r in Q.expected_local_hours(days).collect():
        got.setdefault(r.fecha, []).append(r.h)
    assert len(got["2024-03-31"]) == 23 and 2 not in got["2024-03-31"]
    assert len(got["2024-03-30"]) == 24 and len(got["2024-10-27"]) == 24


def test_sample_size_per_large_city_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    from isobar.plans.common import raw

    n = {r.ciudad: r["count"] for r in raw(spark, root).groupBy("ciudad").count().collect()}
    got = {r.ciudad: r["count"] for r in Q.stratified_sample_per_city(spark, root).groupBy("ciudad").count().collect()}
    assert set(got) == set(n)
    for city, size in n.items():
        if size >= 1000:
            assert abs(got[city] - 0.01 * size) <= 4 * math.sqrt(0.01 * size), city


def test_small_counts_are_exact_even_when_another_count_is_large(spark):
    from pyspark.sql import functions as F

    from isobar.operators.sketches import distinct_counts

    # Made-up rows: one day with 3 cities and 3000 distinct hours.
    df = spark.range(3000).select(
        F.lit("d").alias("fecha"), (F.col("id") % 3).cast("string").alias("ciudad"), F.col("id").cast("string").alias("h")
    )
    r = distinct_counts(df, ["fecha"], {"keys_est": F.struct("ciudad", "h"), "cities_est": F.col("ciudad")}).first()
    assert r.cities_est == 3 and abs(r.keys_est - 3000) <= 150


def test_each_copy_of_a_row_draws_on_its_own(spark):
    df = spark.range(1).selectExpr("'a' AS place", "explode(sequence(1, 5000)) AS n").select("place")
    assert 900 < bernoulli_sample_with_floor(df, ["place"], 0.2, 1).count() < 1100


def test_a_sampled_place_without_a_name_gets_no_further_row(spark):
    df = spark.range(50).selectExpr("CAST(NULL AS string) AS place", "id")
    assert bernoulli_sample_with_floor(df, ["place"], 1.0, 1).count() == 50
    assert bernoulli_sample_with_floor(df, ["place"], 0.0, 1).count() == 1


def test_sampling_compares_only_rows_that_can_be_drawn(spark):
    df = spark.range(20000).selectExpr("id % 3 AS place", "id")
    sample = bernoulli_sample_with_floor(df, ["place"], 0.01, 1)
    assert 140 < sample.count() < 260
    assert "exists(" in sample._jdf.queryExecution().optimizedPlan().toString()
