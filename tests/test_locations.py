"""Location jobs: reference SQL, brute-force pairs and components."""

from __future__ import annotations

import itertools
import math

import pytest

from isobar.plans import locations as L
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job,sql",
    [(L.location_validation, L.LOCATION_VALIDATION_SQL), (L.request_plan, L.REQUEST_PLAN_SQL),
     (L.near_duplicate_locations, L.NEAR_DUPLICATE_LOCATIONS_SQL)],
    ids=["location_validation", "request_plan", "near_duplicate_locations"],
)
def test_matches_reference_sql(spark, any_root, job, sql):
    assert_same(job(spark, any_root), any_root, sql)


def _hav(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_grid_pairs_equal_brute_force_on_awkward_points(spark):
    # Made-up places: across the date line, at a pole, chained 9 km apart, and far away.
    pts = [("a", 0.0, 179.99), ("b", 0.0, -179.99), ("c", 89.999, 0.0), ("d", 89.999, 180.0),
           ("e", 10.0, 10.0), ("f", 10.0809, 10.0), ("g", 10.1618, 10.0), ("h", -45.0, 60.0)]
    df = spark.createDataFrame(pts, "city string, lat double, lon double")
    got = {(r.city_a, r.city_b) for r in L.pairs_within(df, 10.0).collect()}
    want = {(a[0], b[0]) for a, b in itertools.combinations(sorted(pts), 2) if _hav(a[1:], b[1:]) <= 10.0}
    assert got == want


def test_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {r.city: (r.cluster_id, r.cluster_size) for r in L.location_proximity_clusters(spark, root).collect()}
    pairs = duck(root, L._PAIR_DISTANCES + "SELECT * FROM p WHERE distance_km <= 10.0")
    valid = duck(root, "SELECT city FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL "
                       "AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").city.tolist()
    parent = {c: c for c in valid}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a, b in zip(pairs.city_a, pairs.city_b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in valid:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == want


def test_components_follow_long_chains(spark, tmp_folder):
    from pyspark.sql import functions as F

    from isobar.operators.components import connected_components

    n = 300
    nodes = spark.range(n).select(F.format_string("n%04d", "id").alias("id"))
    edges = spark.range(n - 1).select(
        F.format_string("n%04d", F.col("id") + 1).alias("src"), F.format_string("n%04d", "id").alias("dst")
    )
    labels = connected_components(spark, nodes, edges, tmp_folder)
    assert {r.label for r in labels.collect()} == {"n0000"}


def test_link_edges_give_the_same_components_as_all_pairs(spark, tmp_folder):
    import random

    from pyspark.sql import functions as F

    from isobar.operators.components import connected_components

    rnd = random.Random(4)
    # Made-up places: a dense blob, a chain and scattered points.
    pts = [(f"b{i:03d}", 40.0 + rnd.random() * 0.05, -3.0 + rnd.random() * 0.05) for i in range(60)]
    pts += [(f"c{i:03d}", 41.0 + 0.08 * i, 2.0) for i in range(15)]
    pts += [(f"s{i:03d}", rnd.uniform(-80, 80), rnd.uniform(-179, 179)) for i in range(40)]
    df = spark.createDataFrame(pts, "city string, lat double, lon double")
    nodes = df.select(F.col("city").alias("id"))
    a = connected_components(spark, nodes, L.link_edges(df, 10.0), f"{tmp_folder}/a")
    b = connected_components(
        spark, nodes, L.pairs_within(df, 10.0).select(F.col("city_a").alias("src"), F.col("city_b").alias("dst")),
        f"{tmp_folder}/b",
    )
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
