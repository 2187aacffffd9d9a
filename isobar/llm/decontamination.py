"""Find benchmark phrases in a corpus with one FM-index per shard of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import ALPHANUMERIC, chunks, words

HITS = "doc_id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<bigint>"


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Suffix array of an integer sequence by prefix doubling."""
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    rank = np.zeros(n, np.int64)
    rank[order[1:]] = np.cumsum(tokens[order[1:]] != tokens[order[:-1]])
    step = 1
    while n and rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        step *= 2
    return order


class WaveletTree:
    """Rank queries over an integer sequence: one bit vector with prefix counts per level."""

    def __init__(self, sequence: np.ndarray):
        self.bits = max(1, int(sequence.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (sequence >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the end beside it."""
        low, high = np.zeros_like(ends), ends
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (symbols >> (self.bits - 1 - depth)) & 1
            low = np.where(bit, zeros + ones[low], low - ones[low])
            high = np.where(bit, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    """Backward search over a token sequence; positions come from a sampled suffix array."""

    def __init__(self, tokens: np.ndarray, sample: int = 8):
        self.text = np.append(tokens.astype(np.int64) + 1, 0)  # 0 ends the text and sorts first
        order = suffix_order(self.text)
        self.last = self.text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(self.text))])
        self.marked = order % sample == 0
        self.kept = order[self.marked]
        self.marks = np.cumsum(self.marked) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix-order interval of each row of an integer matrix of equally long phrases."""
        symbols = phrases.astype(np.int64) + 1
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.text), np.int64)
        live = np.flatnonzero((symbols < len(self.before) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), live)] = 0
        for column in range(phrases.shape[1] - 1, -1, -1):
            s = symbols[live, column]
            low[live] = self.before[s] + self.tree.rank(s, low[live])
            high[live] = self.before[s] + self.tree.rank(s, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of places in suffix order, walking back to the nearest sample."""
        at, steps, out = places.copy(), np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        left = np.arange(len(places))
        while len(left):
            there = self.marked[at[left]]
            done = left[there]
            out[done] = self.kept[self.marks[at[done]]] + steps[done]
            left = left[~there]
            s = self.last[at[left]]
            at[left] = self.before[s] + self.tree.rank(s, at[left])
            steps[left] += 1
        return out


@dataclass
class Phrases:
    """Distinct windows of the benchmark as word numbers, grouped by length.

    ``groups`` holds (phrases, first, items): phrase i comes from items[first[i]:first[i + 1]].
    """

    vocabulary: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def phrases_of(items: list[tuple[int, str]], length: int) -> Phrases:
    """All windows of ``length`` words of each text; a shorter text is one window."""
    ids = [i for i, _ in items]
    hashed: list[np.ndarray] = []
    for chunk in chunks(pa.array([t for _, t in items], pa.string())):
        _, _, rows, h = words(chunk, ALPHANUMERIC)
        hashed += [h[a:b] for a, b in zip(rows[:-1], rows[1:])]
    vocabulary = np.unique(np.concatenate(hashed)) if hashed else np.zeros(0, np.uint64)
    found: dict[int, dict[tuple, set]] = {}
    for item, h in zip(ids, hashed):
        tokens = np.searchsorted(vocabulary, h) + 1
        size = min(length, len(tokens))
        for start in range(len(tokens) - size + 1 if size else 0):
            found.setdefault(size, {}).setdefault(tuple(tokens[start : start + size].tolist()), set()).add(item)
    groups = []
    for _, windows in sorted(found.items()):
        owners = [sorted(s) for s in windows.values()]
        groups.append((np.array(list(windows)), np.cumsum([0] + [len(o) for o in owners]), np.concatenate(owners)))
    return Phrases(vocabulary, groups)


def _runs(inside: np.ndarray, breaks: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of true values, cut at ``breaks``, of at least ``least`` values."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = breaks[(breaks > 0) & (breaks < len(inside))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = ends - starts >= least
    return starts[long], ends[long]


def _search(blocks: list, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            _, _, rows, hashed = words(chunk, ALPHANUMERIC)
            hit = np.zeros(len(hashed) + 1, np.int64)
            docs, items = [], []
            for block in blocks:
                for phrases, first, owners, places in _matches(block.value, rows, hashed):
                    size = phrases.shape[1]
                    np.add.at(hit, places[1], 1)
                    np.add.at(hit, places[1] + size, -1)
                    # One entry per phrase and document, then one per item of the phrase.
                    doc = np.searchsorted(rows, places[1], "right") - 1
                    pairs = np.unique(np.stack([doc, places[0]]), axis=1)
                    count = first[pairs[1] + 1] - first[pairs[1]]
                    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    docs.append(np.repeat(pairs[0], count))
                    items.append(owners[np.repeat(first[pairs[1]], count) + within])
            starts, ends = _runs(np.cumsum(hit[:-1]) > 0, rows, 1)
            span_rows = np.searchsorted(starts, rows)
            base = rows[np.searchsorted(rows, starts, "right") - 1] if len(starts) else starts
            pairs = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)]), axis=1) if docs else np.zeros((2, 0), int)
            item_rows = np.searchsorted(pairs[0], np.arange(len(rows)))
            spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], names=["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first).cast(pa.int64()),
                    pa.array(np.diff(rows)),
                    pa.ListArray.from_arrays(pa.array(span_rows, pa.int32()), spans),
                    pa.ListArray.from_arrays(pa.array(item_rows, pa.int32()), pa.array(pairs[1].astype(np.int64))),
                ],
                names=["doc_id", "n_words", "spans", "items"],
            )


def _matches(phrases: Phrases, rows: np.ndarray, hashed: np.ndarray):
    """(phrases, first, owners, (phrase, word position) of each occurrence) by phrase length.

    Only stretches of benchmark words can hold a phrase, so the index covers just those
    that are long enough, kept apart by a separator that no phrase contains.
    """
    if not phrases.groups or not len(hashed):
        return
    token = np.searchsorted(phrases.vocabulary, hashed)
    token[token == len(phrases.vocabulary)] = 0
    token = np.where(phrases.vocabulary[token] == hashed, token + 1, 0)
    starts, ends = _runs(token > 0, rows, phrases.groups[0][0].shape[1])
    if not len(starts):
        return
    sizes = ends - starts + 1
    places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    kept = token[np.minimum(places, len(token) - 1)]
    kept[np.cumsum(sizes) - 1] = 0
    index = FMIndex(kept)
    for windows, first, owners in phrases.groups:
        low, high = index.search(windows)
        count = high - low
        which = np.repeat(np.arange(len(windows)), count)
        ordinal = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        if len(which):
            yield windows, first, owners, (which, places[index.locate(low[which] + ordinal)])


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, block_items: int = 50_000) -> DataFrame:
    """Where whole documents repeat ``length`` consecutive words of a benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Words
    are runs of letters, digits and non-ASCII characters, A-Z read as a-z. Returns per
    document ``n_words``, the merged ``spans`` of word positions (end exclusive) inside any
    repeated window, and the ``items`` they come from. Texts that are NULL or have no
    words give empty lists; a benchmark text without words matches nothing.

    The benchmark's windows travel to the tasks in blocks of at most ``block_items`` texts,
    so any number of items is searched; documents are read once and never shuffled.
    """
    context = docs.sparkSession.sparkContext
    blocks, items = [], []
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        items.append((row["item_id"], row["text"]))
        if len(items) == block_items:
            blocks.append(context.broadcast(phrases_of(items, length)))
            items = []
    blocks.append(context.broadcast(phrases_of(items, length)))
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _search(blocks, batches), HITS)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10, least_words: int = 5) -> DataFrame:
    """Documents that repeat no window of a benchmark text; columns stay as they are.

    Benchmark texts of fewer than ``least_words`` words are left out: ordinary prose has
    such phrases too, and a document is not contaminated because it says "the answer".
    """
    telling = benchmark.where(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= least_words)
    found = find_passages(docs, telling, length).where(F.size("spans") > 0).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
