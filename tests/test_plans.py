"""Physical-plan checks: the plans Spark picks are the ones the jobs are designed for."""

from __future__ import annotations

import pytest

from isobar import weather as W
from isobar.operators.dedup import latest_per_key
from isobar.plans import curated as C
from isobar.plans import elapsed, history, quality, reports
from isobar.plans.common import raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_newest_version_is_limited_before_the_shuffle(spark, sf001):
    text = formatted(latest_per_key(raw(spark, sf001), W.KEY, W.VERSION))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_three_per_day_is_limited_before_the_shuffle(spark, sf001):
    assert "Partial" in formatted(reports.hottest_cities_per_day(spark, sf001))


def test_today_filter_reaches_the_parquet_scan(spark, sf001):
    text = formatted(C.build_rebuild_rows(raw(spark, sf001), W.SAMPLE_CLOCK))
    assert "PushedFilters: [IsNotNull(fecha), EqualTo(fecha,2024-03-31)]" in text


def test_upsert_reads_only_touched_days(spark, sf001, tmp_folder):
    from pyspark.sql import functions as F

    from isobar.plans.common import curated
    from isobar.sinks.tables import partition_filter, read_table

    path = f"{tmp_folder}/cur"
    curated(spark, sf001).write.partitionBy("fecha").parquet(path)
    t = read_table(spark, path, W.CURATED_SCHEMA).where(partition_filter("fecha", ["2024-03-31"]))
    text = formatted(t)
    assert "PartitionFilters: [isnotnull(fecha" in text and "2024-03-31" in text
    assert t.select(F.countDistinct("fecha")).first()[0] == 1


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_city_summary, reports.rolling_24h_stats, reports.rain_episodes, reports.temperature_gap_fill,
        quality.rows_per_city_day, quality.missing_hours_report, quality.tied_versions_report,
        quality.stratified_sample_per_city, elapsed.row_age, elapsed.freshness_per_city,
        history.forecast_error_by_lead, C.curated_reconcile, C.current_conditions,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("EvalPython", "InPandas", "InArrow", "PythonUDF"):
        assert node not in text, f"{job.__name__} runs Python: {node}"


def test_projection_reads_only_needed_columns(spark, sf001):
    text = formatted(reports.wind_sector_counts(spark, sf001))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "temperatura_c" not in scan and "dir_viento_grados" in scan
