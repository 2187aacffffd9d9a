"""Building-block queries against their reference SQL."""

from __future__ import annotations

import pytest

from isobar.plans import blocks as B
from tests.oracle import assert_same

CASES = [
    (B.table_scan, B.RAW_TABLE_SQL),
    (B.filter_local_day, B.TODAYS_RAW_ROWS_SQL),
    (B.band_classify, B.BANDED_RAW_ROWS_SQL),
    (B.latest_per_key_all, B.NEWEST_PER_KEY_SQL),
    (B.rows_per_key, B.ROWS_PER_CITY_SQL),
    (B.table_row_count, B.RAW_ROW_COUNT_SQL),
    (B.arrays_to_rows, B.BATCH_ROWS_SQL),
    (B.json_snapshot, B.BATCH_ROWS_SQL),
    (B.write_append, B.RAW_WITH_BATCH_APPENDED_SQL),
    (B.merge_update_matched, B.TODAYS_UPDATES_SQL),
    (B.merge_insert_new, B.TODAYS_INSERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def test_format_time_text(spark, sf01):
    rows = B.format_time_text(spark, sf01).collect()
    texts = [r.elapsed_text for r in rows if r.elapsed_text]
    assert texts and all(" días, " in t and t.count(":") == 2 for t in texts)


def test_location_table_falls_back_to_defaults(spark, tmp_folder):
    from isobar import weather as W

    spark.createDataFrame([], "city string, lat double, lon double").write.parquet(f"{tmp_folder}/locations.parquet")
    got = B.location_table(spark, tmp_folder).collect()
    assert [r.city for r in got] == [c for c, _, _ in W.DEFAULT_LOCATIONS]
