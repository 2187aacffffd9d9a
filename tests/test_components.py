"""Connected components on shapes that are hard for labels to spread through."""

from __future__ import annotations

import os

from isobar.operators.components import connected_components


def test_long_chains_and_stars_take_few_rounds(spark, tmp_folder):
    chain = [(i, i + 1) for i in range(1, 300)]
    zigzag = [(1000 + i, 1000 + (i * 7 + 7) % 101) for i in [k * 7 % 101 for k in range(100)]]
    star = [(3000, i) for i in range(2000, 2050)]
    edges = spark.createDataFrame(chain + zigzag + star + [(5000, 5000)], "src bigint, dst bigint")
    nodes = edges.selectExpr("src AS id").union(edges.select("dst"))
    folder = os.path.join(tmp_folder, "rounds")
    got = {r.id: r.label for r in connected_components(spark, nodes, edges, folder).collect()}

    root = {i: i for e in edges.collect() for i in e}
    for a, b in [tuple(e) for e in edges.collect()]:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    assert got == root
    assert sum(f.startswith("edges-") for f in os.listdir(folder)) <= 8
