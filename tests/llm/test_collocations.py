"""Frequent phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from isobar.llm import collocations


def plain(rows, longest, least, top):
    uses = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                uses[lang or "und"].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = set()
    for lang, f in uses.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (i, j) != (0, len(p)) and 5 * phrases[p] >= 4 * f[p[i:j]]}
        best = []
        for p in set(phrases) - inside:
            score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)}
    return out


def test_phrases_equal_plain_counting(spark):
    r = random.Random(1)
    vocabulary = ["new", "York", "é", "of", "the", "it's", "a-b", "x", "zz", "city,", "end."]
    rows = [("en", None), ("en", ""), (None, "New York city"), (None, " \t\n"), ("fr", "one")]
    rows += [(r.choice(["en", "fr", None]), " ".join(r.choices(vocabulary, k=r.randrange(60)))) for _ in range(150)]
    rows += [("en", "New York City"), ("en", "\t".join(r.choices(vocabulary, k=20_000)))] * 2
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    got = [tuple(row) for row in collocations.mine_phrases(docs.repartition(3), longest=4, least=5, top=40).collect()]
    assert set(got) == plain(rows, 4, 5, 40) and len(got) == len(set(got)) > 100
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [600, 9_000])
def test_full_and_sparse_tiles_count_alike(ids):
    r = np.random.default_rng(2)
    left, right = (np.minimum(r.zipf(1.3, 200_000) - 1, ids) for _ in range(2))
    names = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
    limit = lambda x: np.minimum(x, collocations.RANKS)
    places, counts = collocations.count_pairs(limit(left), limit(right), names)
    want = dict(zip(*np.unique(names, return_counts=True)))
    assert dict(zip(names[places], counts)) == want and len(places) == len(want)


@pytest.mark.parametrize("held", [collocations.HELD, 1 << 16])
def test_tasks_shuffle_few_bytes_per_name(monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    uses = [1 + i % 3 for i in range(100_000)] + [127, 128, 1_000]
    texts = [" ".join(f"w{i}" for i, n in enumerate(uses) for _ in range(n))] * 2
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 2, "text": texts})
    packed = pa.Table.from_batches(collocations._count(iter([batch]), 1, []))
    got = Counter()
    for row in packed.to_pylist():
        for high, low, f in zip(row["high"], row["low"], row["f"], strict=True):
            got[row["part"], high, low] += f
    assert sorted(got.values()) == sorted(2 * n for n in uses)
    assert packed.nbytes < 6 * sum(map(len, packed["f"].to_pylist()))
