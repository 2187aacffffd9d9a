"""The newest reading before an event and the nearest place with a reading, against plain searches."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from isobar.operators.nearest import nearest_in_group
from isobar.plans.places import NEAREST_READINGS_SQL, fill_from_nearest, nearest_place_readings, with_last_reading
from tests.oracle import assert_same


def test_newest_reading_before_each_event(spark):
    r, start = random.Random(1), datetime(2024, 3, 29, tzinfo=timezone.utc)
    local = lambda t, form: t.astimezone(ZoneInfo("Europe/Madrid")).strftime(form)
    hours = sorted({(c, local(start + timedelta(hours=r.randrange(96)), "%Y-%m-%dT%H:00")) for c in "AAB" for _ in range(20)})
    readings = [(c, h, r.choice([None, 1.5, 2.5])) for c, h in hours]
    events = [(i, r.choice(["A", "B", "C", None]), r.choice([None, *[start + timedelta(minutes=r.randrange(-600, 7_000))] * 9])) for i in range(200)]
    events += events[:3]
    want = []
    for i, city, at in events:
        before = [x for x in readings if at and x[0] == city and x[1] <= local(at, "%Y-%m-%dT%H:%M")]
        want.append((i, city, *(before[-1][1:] if before else (None, None))))
    got = with_last_reading(
        spark.createDataFrame(events, "id int, ciudad string, happened_at timestamp"),
        spark.createDataFrame(readings, "ciudad string, timestamp_hora string, temperatura_c double"),
        ["temperatura_c"],
    ).select("id", "ciudad", "timestamp_hora", "temperatura_c")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_nearest_place_with_a_reading(spark):
    r = random.Random(2)
    # Poles, both sides of the date line, opposite points, one spot with several names, a dense town.
    spots = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (10.0, 179.99), (10.0, -179.99)]
    spots += [(40.0, -3.0)] * 4 + [(40 + r.random() / 50, -3 + r.random() / 50) for _ in range(30)]
    spots += [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)]
    places = [(f"p{i:02}", lat, lon) for i, (lat, lon) in enumerate(spots)]
    odd = [("x", None, 1.0), ("y", 91.0, 1.0), ("z", float("nan"), 1.0)]
    share = {"2024-03-30T10:00": 0.7, "2024-03-30T11:00": 0.05, "2024-03-31T00:00": 0.02, "2024-03-31T01:00": 0.0}
    readings = [(p, h, r.choice([1.5, 2.5]) if r.random() < s else r.choice([None, float("nan")])) for p, *_ in places + odd for h, s in share.items()]
    has = {(p, h): t for p, h, t in readings if t is not None and t == t}
    unit = lambda lat, lon: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    at = {p: unit(math.radians(a), math.radians(b)) for p, a, b in places}

    def km(u, v):
        cross = [u[i] * v[j] - u[j] * v[i] for i, j in ((1, 2), (2, 0), (0, 1))]
        return 6371 * math.atan2(math.hypot(*cross), sum(a * b for a, b in zip(u, v)))

    want = {}
    for p in at:
        for h in share:
            if (p, h) not in has:
                near = [(km(at[p], at[q]), q) for q in at if (q, h) in has]
                best = min((q for d, q in near if d < min(near)[0] + 1e-6), default=None)
                want[p, h] = (best, has.get((best, h)), km(at[p], at[best]) if best else None)
    got = fill_from_nearest(
        spark.createDataFrame(places + odd, "city string, lat double, lon double"),
        spark.createDataFrame(readings, "ciudad string, timestamp_hora string, temperatura_c double"),
    ).collect()
    assert len(got) == len(want)
    assert {(x.city, x.timestamp_hora): (x.source_city, x.temperatura_c) for x in got} == {k: v[:2] for k, v in want.items()}
    assert all(x.distance_km == pytest.approx(want[x.city, x.timestamp_hora][2], abs=1e-6) for x in got)


def test_search_carries_no_points_along(spark):
    r = random.Random(3)
    spots = lambda n: [("h", round(40 + r.random(), 4), round(-4 + r.random(), 4), f"p{i}", 1.5) for i in range(n)]
    points = spark.createDataFrame(spots(4_000), "hour string, lat double, lon double, city string, t double")

    def shuffled(plan) -> int:
        own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
        return own + sum(shuffled(plan.children().apply(i)) for i in range(plan.children().size()))

    def search(n: int) -> int:
        found = nearest_in_group(spark.createDataFrame(spots(n), points.schema).select("hour", "lat", "lon"), points, "hour", "city", "t")
        assert len(found.collect()) == n
        return shuffled(found._jdf.queryExecution().executedPlan())

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert (search(300) - search(100)) / 200 < 3_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_nearest_readings_of_a_tables_folder(spark, any_root):
    assert_same(nearest_place_readings(spark, any_root), any_root, NEAREST_READINGS_SQL)
