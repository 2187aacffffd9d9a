"""Jobs over the logs of loads and writes, the typed table and the regional check."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.plans import changes, elapsed, loads, locations, regional, typed
from tests.oracle import assert_same

CASES = [
    (loads.raw_late_arrivals, loads.LATE_ARRIVALS_SQL),
    (loads.load_log_reconcile, loads.LOAD_LOG_RECONCILIATION_SQL),
    (changes.curated_history_as_of, changes.CURATED_AS_OF_SQL),
    (typed.raw_typed_table, typed.TYPED_RAW_ROWS_SQL),
    (regional.regional_outlier_check, regional.REGIONAL_DIFFERENCES_SQL),
    (locations.backfill_request_plan, locations.BACKFILL_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def test_late_arrivals_with_equal_times(spark):
    r, start = random.Random(1), datetime(2024, 3, 5, tzinfo=timezone.utc)
    stamp = lambda m: (start + timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S")
    rows = [(i, r.choice("AB"), stamp(r.randrange(40)), start + timedelta(minutes=r.randrange(40)), 1) for i in range(300)]
    rows += [(900, "A", None, start, 1), (901, "A", "2024-13-01T00:00:00", start, 1), (902, "A", "9999-12-31", start, 1)]
    want = {}
    for i, city, s, at, _ in rows[:300]:
        before = [x[2] for x in rows[:300] if x[1] == city and x[3] < at]
        if before and max(before) > s:
            want[i] = (max(before), int((datetime.fromisoformat(max(before)) - datetime.fromisoformat(s)).total_seconds()))
    log = spark.createDataFrame(rows, "load_id bigint, ciudad string, cargado_en_utc string, arrived_at timestamp, n_rows bigint")
    for seconds in (60, 600, 10**6):
        assert {x.load_id: (x.newest_before, x.seconds_behind) for x in loads.late_arrivals(log, seconds).collect()} == want


def test_median_of_even_odd_and_single_groups(spark):
    r = random.Random(2)
    groups = {g: [r.choice([-1.5, 0.0, 2.5, r.uniform(-9, 9)]) for _ in range(g)] for g in range(1, 12)}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g int, v double")
    got = {x.g: (x.n, x["median"]) for x in regional.grouped_median(rows, ["g"], "v").collect()}
    assert got == {g: (len(v), pytest.approx(statistics.median(v), abs=1e-12)) for g, v in groups.items()}


def test_texts_that_are_not_times_are_null(spark):
    # Made-up malformed texts beside good ones.
    rows = [
        ("2024-03-31T02:00", "2024-03-31", "2024-03-31T12:00:00"), ("2024-10-27T02:00", "2024-02-30", "2024-03-31T12:00"),
        ("2024-03-31T24:00", "2024-3-5", "2024-03-31T24:00:00"), ("0000-01-01T00:00", "0000-01-01", "0000-01-01T00:00:00"),
        ("2024-07-01T00:00", "2024-03-05\n", None), (" 2024-07-01T00:00", None, "x"),
    ]
    table = spark.createDataFrame(rows, "timestamp_hora string, fecha string, cargado_en_utc string")
    for c in W.RAW_COLUMNS:
        if c not in table.columns:
            table = table.withColumn(c, F.lit(None))
    got = [(r.hora_utc and str(r.hora_utc), r.fecha and str(r.fecha), r.cargado_en and str(r.cargado_en)) for r in typed.typed(table).select(
        F.col("hora_utc").cast("string"), "fecha", F.col("cargado_en").cast("string")).collect()]
    assert got == [
        (None, "2024-03-31", "2024-03-31 12:00:00"), ("2024-10-27 00:00:00", None, None), (None, None, None), (None, None, None),
        ("2024-06-30 22:00:00", None, None), (None, None, None),
    ]


@pytest.fixture()
def writes(spark):
    """Invented runs over six readings: merges, and rebuilds that leave readings out."""
    r, start, out, states = random.Random(3), datetime(2024, 3, 1, tzinfo=timezone.utc), [], []
    state = {}
    for run in range(14):
        at, mode = start + timedelta(hours=run), "rebuild" if run in (4, 9, 10) else "upsert"
        state = {} if mode == "rebuild" else dict(state)
        for key in r.sample("abcdef", r.randrange(1, 5)):
            state[key] = r.choice([None, float("nan"), 0.0, -0.0, 5.0])
            out.append((key, f"{key}1", state[key], at, mode, "x"))
        states.append((at, state))
    df = spark.createDataFrame(out, "ciudad string, timestamp_hora string, temperatura_c double, transformado_en timestamp, modo string, categoria_temperatura string")
    for f in W.RAW_SCHEMA:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    return df.union(df.limit(3)), states


def test_table_as_of_any_time(writes):
    log, states = writes
    for i in (0, 3, 4, 8, 10, 13):
        at, state = states[i]
        got = changes.table_as_of(log, at + timedelta(minutes=30)).collect()
        assert {r.ciudad: repr(r.temperatura_c) for r in got} == {k: repr(v) for k, v in state.items()} and len(got) == len(state)
    assert changes.table_as_of(log, states[0][0] - timedelta(hours=1)).count() == 0


def test_change_feed_replays_to_every_state(writes):
    log, states = writes
    feed, table = sorted(changes.change_feed(log).collect(), key=lambda r: r.changed_at), {}
    plain = lambda v: "nan" if v != v else v if v is None else v + 0.0
    for at, state in states:
        for r in [r for r in feed if r.changed_at.timestamp() == at.timestamp()]:
            assert (r.action == "insert") == (r.ciudad not in table)
            if r.action == "delete":
                assert r.temperatura_c is None and r.categoria_temperatura is None
                del table[r.ciudad]
            else:
                assert r.action == "insert" or plain(table[r.ciudad]) != plain(r.temperatura_c)
                table[r.ciudad] = r.temperatura_c
        assert {k: plain(v) for k, v in table.items()} == {k: plain(v) for k, v in state.items()}


def test_feed_is_written_one_run_at_a_time(spark, sf001):
    feed = changes.curated_change_feed(spark, sf001)
    runs = spark.read.parquet(f"{sf001}/curated_writes.parquet").select("transformado_en").distinct()
    assert feed.select("changed_at").distinct().exceptAll(runs).count() == 0 < feed.count()
    one = feed.where(F.col("changed_at") == feed.agg(F.max("changed_at")).first()[0])
    assert "PartitionFilters: [isnotnull(changed_at" in one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")


def test_an_unreadable_date_stops_the_strict_job_and_is_named(spark, sf01):
    good = [(1, None), (2, '{"diff_date": "2024-03-30 12:00:00"}')]
    runs = lambda rows: spark.createDataFrame(rows, "run_id bigint, params string")
    assert {(r.run_id, r.dias) for r in elapsed.elapsed_or_fail(runs(good), W.SAMPLE_CLOCK).collect()} == {(1, 19813), (2, 1)}
    for bad, name in [('{"diff_date": "2024-02-31"}', "2024-02-31"), ('{"diff_date": 7}', '"diff_date": 7')]:
        with pytest.raises(Exception, match=name):
            elapsed.elapsed_or_fail(runs([*good, (3, bad)]), W.SAMPLE_CLOCK).collect()
    assert_same(elapsed.elapsed_since_strict(spark, sf01).select("run_id"), sf01, elapsed.READABLE_TRIGGER_DATES_SQL)
