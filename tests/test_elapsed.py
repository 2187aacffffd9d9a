"""Elapsed-time computation: fixed cases, a property against Python, and the jobs."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isobar.functions.timeops import clock, duration_parts, parse_trigger_date
from isobar.plans import elapsed as E
from tests.oracle import assert_same

AS_OF = "2024-01-15 12:00:00"

CASES = [
    ("1970-01-01 00:00:00", (19737, 12, 0, 0)),
    ("2000-06-15 12:30:00", (8613, 23, 30, 0)),
    ("1990-01-01", (12432, 12, 0, 0)),
    ("2024-1-15", (0, 12, 0, 0)),
    ("2024-01-15 12:00:00", (0, 0, 0, 0)),
    ("2024-01-15 12:00:01", (-1, 23, 59, 59)),
    ("2024-01-17", (-2, 12, 0, 0)),
    ("2008-12-15  11:56:32", None),
]
REJECTED = ["2024-01-05T03:04:05", "2024-01-05 03:04", "2023-02-29", "24-01-05", "0000-01-01", "2024-01-05 ",
            "2024-01-05 03:04:05.5", "{{ params.diff_date }}", "12024-01-05"]


def _parts(spark, texts, as_of=AS_OF):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    p = parse_trigger_date(F.col("s"))
    parts = duration_parts(p, clock(as_of))
    return [
        (r.s, None if r.d is None else (r.d, r.h, r.m, r.sec))
        for r in df.select("s", parts["dias"].alias("d"), parts["horas"].alias("h"), parts["minutos"].alias("m"),
                           parts["segundos"].alias("sec")).collect()
    ]


def test_fixed_cases(spark):
    got = dict(_parts(spark, [c[0] for c in CASES if c[1] is not None]))
    for text, want in CASES:
        if want is not None:
            assert got[text] == want, text


def test_two_inner_spaces_are_accepted_and_bad_forms_rejected(spark):
    got = dict(_parts(spark, ["2008-12-15  11:56:32", *REJECTED]))
    assert got["2008-12-15  11:56:32"] is not None
    for t in REJECTED:
        assert got[t] is None, t


@settings(max_examples=25, deadline=None)
@given(st.datetimes(min_value=datetime(1, 1, 2), max_value=datetime(9998, 12, 30)))
def test_matches_python_timedelta(spark, dt):
    dt = dt.replace(microsecond=0)
    text = dt.strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")
    now = datetime(2024, 1, 15, 12, tzinfo=timezone.utc)
    delta = now - dt.replace(tzinfo=timezone.utc)
    want = (delta.days, delta.seconds // 3600, delta.seconds % 3600 // 60, delta.seconds % 60)
    assert _parts(spark, [text])[0][1] == want


def test_diff_date_sources(spark):
    # Made-up run parameters covering each JSON shape.
    rows = [(1, None), (2, "{}"), (3, '{"diff_date": null}'), (4, '{"diff_date": "2024-01-01"}'),
            (5, '{"diff_date": 20240101}'), (6, "not json"), (7, '{"n_tareas": 3}')]
    df = spark.createDataFrame(rows, "run_id long, params string")
    got = {r.run_id: (r.source, r.raw) for r in E.trigger_diff_dates(df).collect()}
    assert got == {
        1: ("default", E.DEFAULT_DIFF_DATE), 2: ("default", E.DEFAULT_DIFF_DATE), 3: ("default", E.DEFAULT_DIFF_DATE),
        4: ("param", "2024-01-01"), 5: ("bad_type", None), 6: ("bad_type", None), 7: ("default", E.DEFAULT_DIFF_DATE),
    }


def test_trigger_jobs_run(spark, sf01):
    e = E.elapsed_since_trigger(spark, sf01)
    v = E.diff_date_validation(spark, sf01)
    assert e.count() == v.count()
    assert e.where(F.col("valid") & F.col("dias").isNull()).count() == 0
    assert e.where(~F.col("valid") & F.col("diff_date").isNotNull()).count() == 0


@pytest.mark.parametrize("job,sql", [(E.row_age, E.ROW_AGE_SQL), (E.freshness_per_city, E.FRESHNESS_PER_CITY_SQL)])
def test_stamp_age_jobs_match_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_elapsed_since_accepts_text_and_both_timestamp_kinds(spark):
    from datetime import datetime

    from isobar.functions.timeops import elapsed_since

    # Made-up inputs: the same instant as text, as wall clock and as an instant.
    df = spark.createDataFrame(
        [("2024-01-15 11:00:00", datetime(2024, 1, 15, 11, 0, 0))],
        "s string, ntz timestamp_ntz",
    ).withColumn("ts", F.col("ntz").cast("timestamp"))
    out = df.select(
        elapsed_since(df, "s", AS_OF).alias("a"),
        elapsed_since(df, "ntz", AS_OF).alias("b"),
        elapsed_since(df, "ts", AS_OF).alias("c"),
    ).first()
    for rec in (out.a, out.b, out.c):
        assert (rec.dias, rec.horas, rec.minutos, rec.segundos) == (0, 1, 0, 0)
        assert rec.diff_date == "2024-01-15T11:00:00+00:00" and rec.ahora_utc == "2024-01-15T12:00:00+00:00"


def test_cast_text_date_strict_and_lenient(spark):
    from isobar.functions.timeops import cast_text_date

    df = spark.createDataFrame([("2024-03-31",), ("31/03/2024",)], "d string")
    lenient = [r[0] for r in df.select(cast_text_date(F.col("d"), strict=False)).collect()]
    assert str(lenient[0]) == "2024-03-31" and lenient[1] is None
    with pytest.raises(Exception):
        df.select(cast_text_date(F.col("d"))).collect()


def _python_trigger(params):
    """The trigger-date rules written out in plain Python."""
    import json
    import re

    if params is None:
        return "default", E.DEFAULT_DIFF_DATE
    try:
        doc = json.loads(params)
    except ValueError:
        return "bad_type", None
    if not isinstance(doc, dict):
        return "bad_type", None
    if doc.get("diff_date") is None:
        return "default", E.DEFAULT_DIFF_DATE
    if isinstance(doc["diff_date"], str):
        return "param", doc["diff_date"]
    return "bad_type", None


def _python_parse(raw):
    import re

    if raw is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?: +(\d{1,2}):(\d{1,2}):(\d{1,2}))?", raw)
    if not m or m.group(1) == "0000":
        return None
    parts = [int(g) if g is not None else 0 for g in m.groups()]
    try:
        return datetime(*parts, tzinfo=timezone.utc)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trigger_jobs_match_python(spark, data_dir, folder):
    from tests.oracle import duck_records

    root = f"{data_dir}/{folder}"
    now = datetime(2024, 3, 31, 12, tzinfo=timezone.utc)
    want_v, want_e = {}, {}
    for r in duck_records(root, "SELECT run_id, params FROM trigger_runs"):
        source, raw = _python_trigger(r["params"])
        parsed = _python_parse(raw)
        want_v[r["run_id"]] = (source, raw, parsed is not None)
        if parsed is None:
            want_e[r["run_id"]] = (False, None, None, None, None, None, None)
        else:
            d = now - parsed
            want_e[r["run_id"]] = (
                True, parsed.strftime("%Y-%m-%dT%H:%M:%S+00:00"), "2024-03-31T12:00:00+00:00",
                d.days, d.seconds // 3600, d.seconds % 3600 // 60, d.seconds % 60,
            )
    got_v = {r.run_id: (r.source, r.raw, r.valid) for r in E.diff_date_validation(spark, root).collect()}
    got_e = {r.run_id: tuple(r)[1:] for r in E.elapsed_since_trigger(spark, root).collect()}
    assert got_v == want_v
    assert got_e == want_e
