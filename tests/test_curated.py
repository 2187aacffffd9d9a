"""Curated-table jobs against their reference SQL, plus storage behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.plans import curated as C
from isobar.sinks.tables import read_table
from tests.oracle import assert_same

CASES = [
    (C.curated_rebuild, C.TODAYS_NEWEST_READINGS_SQL),
    (C.curated_upsert, C.TODAY_MERGED_INTO_CURATED_SQL),
    (C.curated_backfill, C.LAST_FOUR_DAYS_MERGED_INTO_CURATED_SQL),
    (C.curated_day_replace, C.CURATED_WITH_DAY_REPLACED_SQL),
    (C.curated_full_rebuild, C.ALL_NEWEST_READINGS_SQL),
    (C.curated_as_of_load_time, C.READINGS_AS_LOADED_BY_CUTOFF_SQL),
    (C.bad_load_rollback, C.CURATED_AFTER_ROLLBACK_SQL),
    (C.curated_reconcile, C.CURATED_RECONCILIATION_SQL),
    (C.merge_actions, C.TODAYS_MERGE_ACTIONS_SQL),
    (C.current_conditions, C.CURRENT_CONDITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def test_rebuild_sample_counts(spark, sf001):
    df = C.curated_rebuild(spark, sf001)
    assert df.columns == W.CURATED_COLUMNS
    assert df.select(*W.KEY).distinct().count() == df.count()


def test_upsert_is_idempotent_and_touches_only_source_days(spark, sf001, tmp_folder):
    from isobar.plans.common import curated, raw

    path = os.path.join(tmp_folder, "cur")
    curated(spark, sf001).write.partitionBy("fecha").parquet(path)
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("fecha=")}
    src = C.build_rebuild_rows(raw(spark, sf001), W.SAMPLE_CLOCK)
    C.upsert_table(spark, src, path)
    once = sorted(map(tuple, read_table(spark, path, W.CURATED_SCHEMA).collect()), key=repr)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("fecha=")}
    for d, files in before.items():
        if d != "fecha=2024-03-31":
            assert after[d] == files, f"{d} was rewritten"
    C.upsert_table(spark, src, path)
    twice = sorted(map(tuple, read_table(spark, path, W.CURATED_SCHEMA).collect()), key=repr)
    assert once == twice


def test_upsert_rejects_duplicate_source_keys(spark, sf001, tmp_folder):
    from isobar.plans.common import curated

    path = os.path.join(tmp_folder, "cur")
    cur = curated(spark, sf001)
    cur.write.partitionBy("fecha").parquet(path)
    dup = cur.limit(1).unionByName(cur.limit(1))
    with pytest.raises(ValueError):
        C.upsert_table(spark, dup, path)


def test_rebuild_of_empty_day_gives_empty_readable_table(spark, sf001, tmp_folder):
    from isobar.plans.common import raw

    path = os.path.join(tmp_folder, "cur")
    n = C.rebuild_table(spark, raw(spark, sf001), path, as_of="2030-01-01 00:00:00")
    assert n == 0
    assert read_table(spark, path, W.CURATED_SCHEMA).count() == 0


def test_day_replace_empties_a_day_without_raw_rows(spark, sf001, tmp_folder):
    from isobar.plans.common import curated, raw

    path = os.path.join(tmp_folder, "cur")
    curated(spark, sf001).write.partitionBy("fecha").parquet(path)
    rows = raw(spark, sf001).where(F.lit(False))
    from isobar.plans.common import curate

    C.replace_day(spark, curate(rows, W.SAMPLE_CLOCK), path, "2024-03-25")
    t = read_table(spark, path, W.CURATED_SCHEMA)
    assert t.where(F.col("fecha") == "2024-03-25").count() == 0
    assert t.count() == curated(spark, sf001).where(F.col("fecha") != "2024-03-25").count()


def test_rebuild_over_an_existing_table_drops_earlier_days(spark, sf001, tmp_folder):
    from isobar.plans.common import curated, raw

    path = os.path.join(tmp_folder, "cur")
    curated(spark, sf001).write.partitionBy("fecha").parquet(path)
    n = C.rebuild_table(spark, raw(spark, sf001), path, W.SAMPLE_CLOCK)
    t = read_table(spark, path, W.CURATED_SCHEMA)
    assert t.count() == n > 0
    assert {r.fecha for r in t.select("fecha").distinct().collect()} == {"2024-03-31"}
    first = sorted(map(repr, t.collect()))
    # a rerun converges to the same rows
    C.rebuild_table(spark, raw(spark, sf001), path, W.SAMPLE_CLOCK)
    assert sorted(map(repr, read_table(spark, path, W.CURATED_SCHEMA).collect())) == first


def test_upsert_into_empty_table_equals_rebuild(spark, sf001, tmp_folder):
    from isobar.plans.common import raw

    rows = C.build_rebuild_rows(raw(spark, sf001), W.SAMPLE_CLOCK)
    empty = os.path.join(tmp_folder, "empty")
    spark.createDataFrame([], W.CURATED_SCHEMA).write.partitionBy("fecha").parquet(empty)
    C.upsert_table(spark, rows, empty)
    rebuilt = os.path.join(tmp_folder, "rebuilt")
    C.rebuild_table(spark, raw(spark, sf001), rebuilt, W.SAMPLE_CLOCK)
    a = read_table(spark, empty, W.CURATED_SCHEMA)
    b = read_table(spark, rebuilt, W.CURATED_SCHEMA)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts,seed", [(1, 0), (7, 1), (13, 2)])
def test_newest_version_ignores_order_and_partitioning(spark, sf001, parts, seed):
    from isobar.operators.dedup import latest_per_key
    from isobar.plans.common import raw

    r = raw(spark, sf001)
    base = latest_per_key(r, W.KEY, W.VERSION)
    shuffled = latest_per_key(r.orderBy(F.rand(seed)).repartition(parts), W.KEY, W.VERSION)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_next_upsert_finishes_a_rewrite_that_stopped_halfway(spark, sf001, tmp_folder, monkeypatch):
    import shutil

    from isobar.plans.common import curated, raw
    from isobar.sinks import tables

    path = os.path.join(tmp_folder, "cur")
    curated(spark, sf001).write.partitionBy("fecha").parquet(path)
    src = C.build_rebuild_rows(raw(spark, sf001), W.SAMPLE_CLOCK).limit(5).cache()
    rows = lambda p: sorted(map(tuple, read_table(spark, p, W.CURATED_SCHEMA).collect()), key=repr)
    whole = os.path.join(tmp_folder, "whole")
    shutil.copytree(path, whole)
    C.upsert_table(spark, src, whole)

    def stop(*args):  # the day's old folder is gone, the new one not yet in place
        shutil.rmtree(os.path.join(path, "fecha=2024-03-31"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(tables, "rewrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            C.upsert_table(spark, src, path)
    C.upsert_table(spark, src, path)
    assert rows(path) == rows(whole)


def test_rebuild_without_a_clock_uses_today(spark, sf001):
    from datetime import datetime
    from zoneinfo import ZoneInfo

    from isobar.plans.common import raw

    today = datetime.now(ZoneInfo(W.TIMEZONE)).date().isoformat()
    row = raw(spark, sf001).limit(1).withColumn("fecha", F.lit(today))
    assert C.build_rebuild_rows(row).count() == 1
    assert C.build_rebuild_rows(raw(spark, sf001)).count() == 0


def test_upsert_job_writes_only_the_days_it_changes(spark, sf001):
    got = C.curated_upsert(spark, sf001)
    written = {f.split("fecha=")[1].split("/")[0] for f in got.inputFiles() if "fecha=" in f}
    assert written == {"2024-03-31"}


def test_rollback_removes_exactly_the_faulty_rows_and_repeats(spark, sf001, tmp_folder):
    from isobar.plans.common import curated, raw

    paths = [os.path.join(tmp_folder, t) for t in ("raw", "cur")]
    raw(spark, sf001).write.partitionBy("fecha").parquet(paths[0])
    curated(spark, sf001).write.partitionBy("fecha").parquet(paths[1])
    rows = lambda: [sorted(map(repr, read_table(spark, p, s).collect())) for p, s in zip(paths, (W.RAW_SCHEMA, W.CURATED_SCHEMA))]
    good = raw(spark, sf001).where("cargado_en_utc IS NULL OR NOT startswith(cargado_en_utc, '2024-03-30')")
    assert C.roll_back_loads(spark, *paths, "2024-03-30", W.SAMPLE_CLOCK) > 0
    once = rows()
    assert once[0] == sorted(map(repr, good.collect()))
    assert C.roll_back_loads(spark, *paths, "2024-03-30", W.SAMPLE_CLOCK) == 0 and rows() == once
