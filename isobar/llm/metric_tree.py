"""Exact top-k search by inner product, best first through M-trees of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE = 512
HITS = "query_id bigint, vec_id bigint, score bigint"


def quantized(embedding: Column, scale: int) -> Column:
    """Each component as floor(scale * x); NULL if any component is NULL or not finite."""
    whole = F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(embedding) > 0), whole)


class MTree:
    """Metric pages below two levels of routing vectors, with radii and parent distances.

    A page keeps a routing vector, the largest distance from it to a member, and each
    member's own distance. For a query q and a member x of page p, ``q.x <= q.p + |q| d(p, x)``
    follows from the triangle inequality, so whole pages and single members drop out before
    their products are computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        pages = -(-len(ids) // PAGE)
        routing = self.vectors[np.linspace(0, len(ids) - 1, pages).astype(int)]
        near = np.argmin((routing**2).sum(1) - 2 * self.vectors @ routing.T, axis=1)
        members = np.lexsort((self.ids, near))
        # Crowded routing vectors, such as one with thousands of copies, get several pages.
        starts = np.flatnonzero(np.concatenate([[True], np.diff(near[members]) > 0]))
        ends = np.append(starts[1:], len(members))
        cuts = [(a, min(a + 2 * PAGE, e)) for s, e in zip(starts, ends) for a in range(s, e, 2 * PAGE)]
        self.routing = np.array([routing[near[members[a]]] for a, _ in cuts])
        self.pages, self.distances = [], []
        for (a, b), center in zip(cuts, self.routing):
            away = np.sqrt(((self.vectors[members[a:b]] - center) ** 2).sum(1))
            far_first = np.argsort(-away, kind="stable")
            self.pages.append(members[a:b][far_first])
            self.distances.append(away[far_first])
        self.radii = np.array([d[0] for d in self.distances])
        groups = max(1, int(len(cuts) ** 0.5))
        heads = self.routing[np.linspace(0, len(cuts) - 1, groups).astype(int)]
        above = np.argmin((heads**2).sum(1) - 2 * self.routing @ heads.T, axis=1)
        self.nodes = [(heads[g], own) for g in range(groups) if len(own := np.flatnonzero(above == g))]
        self.to_parent = [np.sqrt(((self.routing[own] - head) ** 2).sum(1)) for head, own in self.nodes]

    def search(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best members but ``skip``; ties go to smaller ids."""
        norm = float(np.sqrt(query @ query)) * (1 + 1e-9)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        pages, bounds = [], []
        for (head, own), away in zip(self.nodes, self.to_parent):
            pages.append(own)
            bounds.append(query @ head + norm * (away + self.radii[own]))
        pages, bounds = np.concatenate(pages), np.concatenate(bounds)
        for i in np.argsort(-bounds):
            least = best[-1] if len(best) == k else -np.inf
            if bounds[i] < least:
                break
            page = pages[i]
            center = query @ self.routing[page]
            if center + norm * self.radii[page] < least:
                continue
            # Members are sorted by parent distance: those too close to the center cannot reach.
            live = len(self.pages[page])
            if least > -np.inf and norm > 0:
                live = int(np.searchsorted(-self.distances[page], -(least - center) / norm, "right"))
            rows = self.pages[page][:live]
            score = self.vectors[rows] @ query
            keep = (score >= least) & (self.ids[rows] != skip)
            if keep.any():
                ids, score = np.concatenate([best_ids, self.ids[rows[keep]]]), np.concatenate([best, score[keep]])
                top = np.lexsort((ids, -score))[:k]
                best_ids, best = ids[top], score[top]
        return best_ids, best


def _search(k: int, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Answer a block of queries from a block of vectors, one tree per vector length."""
    out = []
    if len(left) and len(right):
        lengths = left["vector"].map(len)
        for size, queries in right.groupby(right["vector"].map(len)):
            own = left[lengths == size]
            if len(own):
                tree = MTree(own["vec_id"].to_numpy(), np.stack(own["vector"]))
                for q, vector in zip(queries["vec_id"], queries["vector"]):
                    ids, scores = tree.search(np.asarray(vector), k, q)
                    out.append(pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores.astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, rows_per_tree: int = 8192, queries_per_block: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products per query.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers as doubles; exact
    while scores stay below 2**53. A query never finds its own id; only vectors of its
    length count; ties go to the smaller id. NULL ids or vectors take no part.

    Vectors are dealt into blocks by a hash of their id, so copies spread evenly. Every block
    of queries visits every block of vectors as a task of its own and brings back at most
    ``k`` rows a query.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    trees = max(1, -(-vectors.count() // rows_per_tree))
    blocks = max(1, -(-queries.count() // queries_per_block))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("tree", deal(trees)).withColumn("block", every(blocks))
    right = queries.withColumn("block", deal(blocks)).withColumn("tree", every(trees))
    pairs = left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block"))
    hits = pairs.applyInPandas(lambda a, b: _search(k, a, b), HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
