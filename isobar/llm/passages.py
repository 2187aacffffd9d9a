"""Find passages that repeat across documents with small changes, by collinear chaining."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator
from difflib import SequenceMatcher
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.text import NOT_SPACE, U64, chunks, mix, words

BLOCK = 256
# A chain has its first and last match, and all of them as pairs of 64-bit numbers.
CHAIN = "array<struct<at:bigint,first:bigint,last_at:bigint,last_first:bigint,matches:binary>>"
CHAINS = f"doc_id bigint, first_doc_id bigint, chains {CHAIN}"
# Words to leave out on either side after a change, the fewest first.
SKIPS = sorted(((u, v) for u in range(9) for v in range(9) if u or v), key=lambda s: (max(s), abs(s[0] - s[1])))
PASSAGES = "doc_id bigint, start bigint, end bigint, first_doc_id bigint, first_start bigint, first_end bigint, similarity double"

ALIGNED = f"{PASSAGES}, rest {CHAIN}"


def _seeds(width: int, span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest of every ``span`` neighbouring shingle hashes, the first of equals.

    Text that repeats a few words over and over gives the same seed again and again; such
    seeds are numbered, so that they match in order. ``run`` names the two seeds that
    follow in the text, the next one in its upper half.
    """
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            _, _, rows, hashed = words(chunk, NOT_SPACE)
            joined = hashed.copy()
            for i in range(1, width):
                joined[:-i] = mix(joined[:-i]) + hashed[i:]
            joined = mix(joined)
            picked, owner = [], []
            for row, (start, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                n = end - start - width + 1
                if n < 1:
                    continue
                least = (joined[start : start + n] & U64(0xFFFFFFFF00000000)) | np.arange(n).astype(U64)
                reach = 1
                while reach < min(span, n):
                    step = min(reach, min(span, n) - reach)
                    least = np.minimum(least[:-step], least[step:])
                    reach += step
                at = np.unique(least & U64(0xFFFFFFFF)).astype(np.int64)
                picked.append(at + start)
                owner.append(np.full(len(at), row))
            if picked:
                picked, owner = np.concatenate(picked), np.concatenate(owner)
                seed = joined[picked]
                new = np.concatenate([[True], (seed[1:] != seed[:-1]) | (owner[1:] != owner[:-1])])
                number = np.arange(len(seed)) - np.flatnonzero(new)[np.cumsum(new) - 1]
                seed = mix(seed + number.astype(U64))
                follow = np.zeros((2, len(seed)), U64)
                for k in (1, 2):
                    follow[k - 1, :-k] = np.where(owner[k:] == owner[:-k], seed[k:] >> U64(32), U64(0))
                run = (follow[0] << U64(32)) | follow[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(run.view(np.int64)), pa.array(ids[chunk.first + owner]), pa.array(picked - rows[owner])],
                    names=["seed", "run", "doc_id", "at"],
                )


class RecentMaxima:
    """A Fenwick tree over places: the greatest value in the first places, of those added recently.

    Every node queues the values that could still become its greatest, so old ones leave
    from the front as the search moves on.
    """

    def __init__(self, size: int):
        self.size, self.nodes = size, defaultdict(deque)

    def add(self, place: int, when: int, value: tuple) -> None:
        node = place + 1
        while node <= self.size:
            queue = self.nodes[node]
            while queue and queue[-1][1] <= value:
                queue.pop()
            queue.append((when, value))
            node += node & -node

    def best(self, places: int, since: int) -> tuple:
        found = (-inf, -1)
        while places:
            if queue := self.nodes.get(places):
                while queue and queue[0][0] < since:
                    queue.popleft()
                if queue:
                    found = max(found, queue[0][1])
            places -= places & -places
        return found


def chain(anchors: list[tuple[int, int]], width: int, gap_cost: float, most_gap: int) -> list[list[tuple[int, int]]]:
    """Split matches (at, first) into the best chains that advance on both sides.

    A chain earns ``width`` a match and pays ``gap_cost`` per word it advances on either
    side. Only matches within ``most_gap`` words on both sides can precede another, so
    passages further apart make chains of their own. The words before ``first`` lie in its own
    block of ``most_gap`` places and, from the same offset on, in the block before; one tree
    per block answers for its beginning and one, in reverse, for its end.
    """
    # Of matches at one place the last comes first, so none of them can precede another.
    anchors = sorted(set(anchors), key=lambda m: (m[0], -m[1]))
    score, before = [float(width)] * len(anchors), [-1] * len(anchors)
    heads, tails = (defaultdict(lambda: RecentMaxima(most_gap)) for _ in range(2))
    for i, (at, first) in enumerate(anchors):
        block, offset = divmod(first, most_gap)
        since, paid = at - most_gap, gap_cost * (at + first)
        value, j = max(heads[block].best(offset, since), tails[block - 1].best(most_gap - offset, since))
        if value > paid:
            score[i], before[i] = width + value - paid, j
        heads[block].add(offset, at, (score[i] + paid, i))
        tails[block].add(most_gap - 1 - offset, at, (score[i] + paid, i))
    chains, used = [], set()
    for i in sorted(range(len(anchors)), key=lambda i: -score[i]):
        own = []
        while i >= 0 and i not in used:
            used.add(i)
            own.append(anchors[i])
            i = before[i]
        if own:
            chains.append(own[::-1])
    return chains


def _packed(own: list[tuple[int, int]]) -> dict:
    (at, first), (last_at, last_first) = own[0], own[-1]
    return {"at": at, "first": first, "last_at": last_at, "last_first": last_first, "matches": np.array(own, np.int64).tobytes()}


def _chain(width: int, most_gap: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, first, matches in zip(batch["doc_id"], batch["first_doc_id"], batch["matches"]):
            seeds = {(m["at"], m["first"]): m["seeds"] for m in matches}
            # One seed alone is a common phrase; how long the passage is shows when the texts are compared.
            kept = [own for own in chain(list(seeds), width, 0.02, most_gap) if len(own) > 1 or seeds[own[0]] > 1]
            if kept:
                out.append((doc, first, [_packed(own) for own in kept]))
        yield pd.DataFrame(out, columns=["doc_id", "first_doc_id", "chains"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each text in blocks of ``BLOCK`` words."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            _, _, rows, hashed = words(chunk, NOT_SPACE)
            short = (hashed >> U64(32)).astype(np.uint32)
            cut = [(row, b, short[a:e][b * BLOCK : (b + 1) * BLOCK].tobytes()) for row, (a, e) in enumerate(zip(rows[:-1], rows[1:])) for b in range(-(-(e - a) // BLOCK))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[chunk.first + r] for r, _, _ in cut], pa.int64()), pa.array([b for _, b, _ in cut], pa.int64()), pa.array([w for *_, w in cut], pa.binary())],
                names=["owner", "block", "words"],
            )


def extend(x: list[int], y: list[int]) -> tuple[list[tuple[int, int, int]], list[bool]]:
    """Follow two texts from their start across changed words.

    Returns the places (in x, in y, words alike so far) where a stretch of equal words ends,
    and which of the texts were at their end when the search stopped.
    """
    i = j = same = 0
    places = [(0, 0, 0)]
    while True:
        begin = i
        while i < len(x) and j < len(y) and x[i] == y[j]:
            i, j = i + 1, j + 1
        if i > begin:
            same += i - begin
            places.append((i, j, same))
        if max(i, j) - same > 10 and same < 0.6 * max(i, j):
            return places, [False, False]
        for u, v in SKIPS:
            if i + u + 1 < len(x) and j + v + 1 < len(y) and x[i + u] == y[j + v] and x[i + u + 1] == y[j + v + 1]:
                break
        else:
            return places, [len(x) - i <= SKIPS[-1][0] + 1, len(y) - j <= SKIPS[-1][0] + 1]
        if u == v:
            same += sum(p == q for p, q in zip(x[i : i + u], y[j : j + v]))
        i, j = i + u, j + v


def align(
    left: np.ndarray, right: np.ndarray, anchors: list[tuple[int, int]], width: int, least_words: int, similarity: float
) -> tuple[int, int, int, int, float, list[bool], list[bool]]:
    """Bounds of a chained passage on both sides, and the share of words that agree.

    Each end lies where going on would cost more likeness than it adds words. A passage
    that is too short that way takes in all that ``similarity`` allows. The last two values
    tell on which side the search came to the beginning and to the end of the given words.
    """
    (a, b), (c, d) = anchors[0], anchors[-1]
    c, d = c + width, d + width
    core, i, j = 0, a, b
    for p, q in [*anchors[1:], (c, d)]:
        if p > i or q > j:
            x, y = left[i:p], right[j:q]
            if len(x) == len(y) and (x == y).all():
                core += len(x)
            elif len(x) and len(y):
                core += sum(m.size for m in SequenceMatcher(None, x.tolist(), y.tolist(), False).get_matching_blocks())
        i, j = max(i, p), max(j, q)
    back, head = extend(left[:a][::-1].tolist(), right[:b][::-1].tolist())
    ahead, tail = extend(left[c:].tolist(), right[d:].tolist())

    def bounds(u, v):
        n = max(c - a + u[0] + v[0], d - b + u[1] + v[1])
        return a - u[0], c + v[0], b - u[1], d + v[1], (core + u[2] + v[2]) / n

    worth = lambda place: (place[2] - similarity * max(place[:2]), place[0])
    found = bounds(max(back, key=worth), max(ahead, key=worth))
    if found[1] - found[0] < least_words or found[4] < similarity:
        while (found := bounds(back[-1], ahead[-1]))[4] < similarity and len(back) + len(ahead) > 2:
            longer = max((p for p in (back, ahead) if len(p) > 1), key=lambda p: max(p[-1][:2]) - p[-1][2])
            longer.pop()
    return *found, head, tail


def _around(blocks: dict[int, bytes], low: int, high: int, margin: int) -> tuple[np.ndarray, int, bool, bool]:
    """The words at hand around ``low`` to ``high``, where they begin, and whether the text has more at either end."""
    first = last = low // BLOCK
    while first - 1 in blocks:
        first -= 1
    while last + 1 in blocks:
        last += 1
    more = last >= (high + margin) // BLOCK and len(blocks[last]) == 4 * BLOCK
    return np.frombuffer(b"".join(blocks[b] for b in range(first, last + 1)), np.uint32), first * BLOCK, first > 0, more


def _align(width: int, margin: int, least_words: int, similarity: float, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages; those that may go on beyond the words at hand come with their chain as ``rest``."""
    for batch in batches:
        out = []
        for doc, first, chains, parts in zip(batch["doc_id"], batch["first_doc_id"], batch["chains"], batch["parts"]):
            blocks, done = [{p["block"]: p["words"] for p in parts if p["side"] == side} for side in (0, 1)], []
            for own in sorted((np.frombuffer(c["matches"], np.int64).reshape(-1, 2).tolist() for c in chains), key=len, reverse=True):
                if any(a <= own[0][0] and own[-1][0] < c and b <= own[0][1] and own[-1][1] < d for a, c, b, d in done):
                    continue
                (left, i, *cut), (right, j, *also) = (_around(blocks[k], own[0][k], own[-1][k] + width, margin) for k in (0, 1))
                a, c, b, d, same, *stops = align(left, right, [(p - i, q - j) for p, q in own], width, least_words, similarity)
                # Where a document itself ends, more words of the other one lead nowhere.
                more = any(any(stop) and all(m for s, m in zip(stop, both) if s) for stop, both in zip(stops, zip(cut, also)))
                a, c, b, d = a + i, c + i, b + j, d + j
                if more or (c - a >= least_words and same >= similarity):
                    done.append((a, c, b, d))
                    out.append((doc, a, c, first, b, d, same, [_packed(own)] if more else []))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in ALIGNED.split(", ")])


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop passages that lie within another one of the same text with an origin as early."""
    for batch in batches:
        out = []
        for doc, found in zip(batch["doc_id"], batch["found"]):
            starts, ends = [], []
            for p in sorted(found, key=lambda p: (p["first_doc_id"], p["start"] - p["end"], p["start"], p["first_start"])):
                i = bisect_right(starts, p["start"])
                if i and ends[i - 1] >= p["end"]:
                    continue
                # Both lists stay sorted, because what the new passage covers leaves them.
                low, high = bisect_left(starts, p["start"]), bisect_right(ends, p["end"])
                starts[low : max(low, high)], ends[low : max(low, high)] = [p["start"]], [p["end"]]
                out.append((doc, *(p[c] for c in ("start", "end", "first_doc_id", "first_start", "first_end", "similarity"))))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in PASSAGES.split(", ")])


def repeated_passages(
    docs: DataFrame, width: int = 5, span: int = 12, least_words: int = 50, similarity: float = 0.8, most_gap: int = 60
) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier text has, nearly or exactly.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, start, end`` in words (end
    exclusive), the passage in the document that had it first, and the share of words that
    agree. Seeds are shingles of ``width`` words, at least one in every ``span``. A seed
    links each document to the first place that has it, to the first that has the next seed
    too, and to the first that has the next two; never to all others. So a passage whose
    sentences come from different texts still meets the text that had them together. Of
    passages within each other those with the earlier origin stay: a passage in n documents
    gives n - 1 rows. NULL and shorter texts give none; rows without a ``doc_id`` are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    seeds = docs.mapInArrow(lambda b: _seeds(width, span, b), "seed bigint, run bigint, doc_id bigint, at bigint").repartition("seed")
    place = F.struct("doc_id", "at")
    following = [[], [F.shiftright("run", 32)], [F.col("run")]]
    earliest = [F.first(place).over(Window.partitionBy("seed", *f).orderBy("doc_id", "at").rowsBetween(Window.unboundedPreceding, 0)) for f in following]
    one, two, three = (F.col(c) for c in ("one", "two", "three"))
    origins = seeds.select("doc_id", "at", *(e.alias(c) for e, c in zip(earliest, ("one", "two", "three")))).where(one < place)
    link = lambda origin, n: F.struct(origin.alias("origin"), F.lit(n).alias("seeds"))
    links = F.array(link(three, 3), F.when(two != three, link(two, 2)), F.when(one != two, link(one, 1)))
    matches = origins.select("doc_id", "at", F.explode(links).alias("link")).where(F.col("link.origin") < place)
    matches = matches.groupBy("doc_id", F.col("link.origin.doc_id").alias("first_doc_id")).agg(
        F.collect_list(F.struct("at", F.col("link.origin.at").alias("first"), "link.seeds")).alias("matches")
    )
    chains = matches.where((F.size("matches") > 1) | (F.col("matches")[0]["seeds"] > 1))
    chains = chains.mapInPandas(lambda b: _chain(width, most_gap, b), CHAINS).checkpoint()

    found, margin = None, least_words
    while found is None or not chains.isEmpty():
        aligned = _compare(docs, chains, margin, width, least_words, similarity).checkpoint()
        closed = aligned.where("size(rest) = 0").drop("rest")
        found = closed if found is None else found.union(closed)
        chains = aligned.where("size(rest) > 0").groupBy("doc_id", "first_doc_id").agg(F.flatten(F.collect_list("rest")).alias("chains"))
        margin *= 16
    rows = F.collect_list(F.struct("start", "end", "first_doc_id", "first_start", "first_end", "similarity"))
    return found.groupBy("doc_id").agg(rows.alias("found")).mapInPandas(_distinct, PASSAGES)


def _compare(docs: DataFrame, chains: DataFrame, margin: int, width: int, least_words: int, similarity: float) -> DataFrame:
    """Align each chain on the words around it, from both documents, in blocks that copies share."""

    def wanted(side: int, owner: str, place: str) -> DataFrame:
        low = lambda c: F.greatest(F.floor((c[place] - margin) / BLOCK), F.lit(0))
        high = lambda c: F.floor((c[f"last_{place}"] + width + margin) / BLOCK)
        block = F.explode(F.array_distinct(F.flatten(F.transform("chains", lambda c: F.sequence(low(c), high(c))))))
        return chains.select("doc_id", "first_doc_id", F.lit(side).alias("side"), F.col(owner).alias("owner"), block.alias("block"))

    asked = wanted(0, "doc_id", "at").union(wanted(1, "first_doc_id", "first"))
    involved = asked.select(F.col("owner").alias("doc_id")).distinct()
    blocks = docs.join(involved, "doc_id", "left_semi").mapInArrow(_blocks, "owner bigint, block bigint, words binary")
    parts = asked.join(blocks, ["owner", "block"]).groupBy("doc_id", "first_doc_id")
    both = chains.join(parts.agg(F.collect_list(F.struct("side", "block", "words")).alias("parts")), ["doc_id", "first_doc_id"])
    return both.mapInPandas(lambda b: _align(width, margin, least_words, similarity, b), ALIGNED)
