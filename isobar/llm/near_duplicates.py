"""Link documents with nearly equal word shingles, through trees over count vectors.

Sets of Jaccard similarity ``t`` or more differ in at most ``(1 - t) / (1 + t)`` of their
joint size. If shingles are hashed into more groups than that, some group holds the same
shingles in both sets. Documents therefore meet by the content of their groups, which no
short common passage makes equal. All groups are used, so no link is lost; a caller that is
short of disk may set a number of them that is enough for long documents, as differences
hashed at random hardly ever reach every one. A tree over vectors of group counts then bounds the overlap of documents that
met by the summed minima. What survives forms blocks, in which the exact sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import NOT_SPACE, U64, Chunk, chunks, mix, words
from isobar.operators.components import connected_components
from isobar.session import run_folder

COUNT_GROUPS = 256
LEAF = 16


def shingle_sets(chunk: Chunk, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's ``width``-word shingles.

    A text of fewer words is one shingle; a text without words has none.
    """
    _, _, rows, hashed = words(chunk, NOT_SPACE)
    joined = hashed.copy()
    for i in range(1, width):
        joined[:-i] = mix(joined[:-i]) + hashed[i:]
    joined = mix(joined)
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - start >= width:
            yield np.unique(joined[start : end - width + 1])
        elif end > start:
            short = hashed[start : start + 1]
            for i in range(start + 1, end):
                short = mix(short) + hashed[i : i + 1]
            yield mix(short + U64(end - start))
        else:
            yield np.zeros(0, U64)


def size_limits(most: int) -> list[int]:
    """Lower limits of the size classes, each half as large again as the one before."""
    limits = [1]
    while limits[-1] <= most:
        limits.append(max(limits[-1] + 1, limits[-1] * 3 // 2))
    return limits


def meeting_keys(s: np.ndarray, limits: list[int], similarity: Fraction, most_groups: int | None = None) -> np.ndarray:
    """Keys of a set: any two sets that are similar enough have at least one in common.

    A set also takes the keys of the next size class if a partner may lie there, which
    covers all partners for similarities from 2/3 up. A group that is empty on both sides
    proves nothing, hence the spare groups; the rare sets with more empty groups than that
    add the keys of a prefix filter: the smallest shingles, of which similar sets share one.
    With ``most_groups``, sets that may differ in more shingles than that give only the keys
    of their first ``most_groups`` groups.
    """
    size = len(s)
    own = int(np.searchsorted(limits, size, "right")) - 1
    keys = []
    for level in (own, own + 1):
        if level > own and size < similarity * limits[level]:
            break
        most = limits[level + 1] - 1
        apart = int(2 * most * (1 - similarity) / (1 + similarity))
        spare = 1 + apart // 16 if apart else 0
        long = most_groups is not None and apart > most_groups
        groups = apart if long else apart + 1 + spare
        # The smaller of two sets bounds how far they are apart, so its first groups are enough.
        used = most_groups if long else min(apart, int(size * (1 - similarity) / similarity)) + 1 + spare
        group = ((s >> U64(32)) * U64(groups)) >> U64(32)  # grows with the hash, so groups are runs
        group = group[: np.searchsorted(group, U64(used))]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
        if len(first):
            content = np.add.reduceat(mix(s[: len(group)]), first)
            keys.append(mix(content + mix(group[first] + U64((level + 1) << 32))))
        if not long and used - len(first) > spare:
            least = -(-similarity.numerator * size // similarity.denominator)
            keys.append(mix(s[: size - least + 1] + U64(level + 1)))
    return np.concatenate(keys) if keys else np.zeros(0, U64)


def group_counts(s: np.ndarray) -> np.ndarray:
    """How many shingles of a set fall into each of ``COUNT_GROUPS`` groups."""
    return np.bincount((s >> U64(56)).astype(np.int64), minlength=COUNT_GROUPS).astype(np.uint32)


def _profile(width: int, similarity: Fraction, most_groups: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    limits = size_limits(1 << 40)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            sizes, marks, keys, counts = [], [], [], []
            for s in shingle_sets(chunk, width):
                sizes.append(len(s))
                counts.append(group_counts(s).tobytes())
                marks.append((int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64))))
                keys.append(meeting_keys(s, limits, similarity, most_groups).view(np.int64) if len(s) else np.zeros(0, np.int64))
            ends = np.cumsum([0] + [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first),
                    pa.array(sizes, pa.int64()),
                    pa.array([m[0] for m in marks], pa.int64()),
                    pa.array([m[1] for m in marks], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                    pa.array(counts, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "mark", "mark2", "keys", "counts"],
            )


def _sets(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(chunk.first, chunk.last - chunk.first),
                    pa.array([s.tobytes() for s in shingle_sets(chunk, width)], pa.binary()),
                ],
                names=["doc_id", "shingles"],
            )


class CountTree:
    """An R-tree packed over count vectors; each node keeps the largest count per group."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        # Similar sets have similar sizes and counts, so sorted runs make tight leaves.
        self.order = np.lexsort((*counts[:, :4].T, sizes))
        self.counts, self.sizes = counts[self.order], sizes[self.order]
        starts = np.arange(0, len(counts), LEAF)
        self.levels = [(np.maximum.reduceat(self.counts, starts), np.minimum.reduceat(self.sizes, starts))]
        while len(self.levels[-1][0]) > 1:
            most, least = self.levels[-1]
            starts = np.arange(0, len(most), LEAF)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def search(self, counts: np.ndarray, size: int, similarity: float) -> np.ndarray:
        """Numbers of the points whose summed minima with ``counts`` allow the similarity."""
        need = similarity / (1 + similarity)
        nodes = np.zeros(1, np.int64)
        for most, least in [*self.levels[::-1], (self.counts, self.sizes)]:
            if most is not self.levels[-1][0]:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(most)]
            bound = np.minimum(most[nodes], counts).sum(axis=1)
            nodes = nodes[bound + 1e-6 >= need * (least[nodes] + size)]
        return self.order[nodes]


def link_block(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: Fraction) -> list[tuple[int, int]]:
    """Links that connect the block as all its similar (left, right) pairs would.

    Pairs that are already connected need no check. Each group found is given as links to
    its smallest document.
    """
    counts = np.array([group_counts(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(ids))
    points = np.flatnonzero(right)
    tree = CountTree(counts[points], sizes[points])
    everything = np.concatenate([sets[i] for i in points])
    begins = np.concatenate([[0], np.cumsum(sizes[points])])
    place = np.zeros(len(ids), np.int64)
    place[points] = np.arange(len(points))
    for i in np.flatnonzero(left):
        near = points[tree.search(counts[i], sizes[i], float(similarity))]
        near = near[root[near] != root[i]]
        if not len(near):
            continue
        # Exact overlaps with all surviving partners at once.
        size = sizes[near]
        offset = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(offset - begins[place[near]], size)
        partner = everything[at]
        found = np.minimum(np.searchsorted(sets[i], partner), sizes[i] - 1)
        both = np.add.reduceat((sets[i][found] == partner).astype(np.int64), offset)
        union = size + sizes[i] - both
        for j in near[both * similarity.denominator >= union * similarity.numerator]:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
    return stars(ids, root)


def stars(ids: np.ndarray, root: np.ndarray) -> list[tuple[int, int]]:
    """Links from the smallest id of each group to its others."""
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, ids)
    return [(int(a), int(b)) for a, b in zip(smallest[root], ids) if a != b]


def _bound(similarity: Fraction, block: pd.DataFrame) -> pd.DataFrame:
    """Group the documents of a block whose counts allow the similarity."""
    ids, sizes = block["doc_id"].to_numpy(), block["n_shingles"].to_numpy()
    counts = np.stack([np.frombuffer(b, np.uint32) for b in block["counts"]])
    slot, low, high = block["slot"].to_numpy(), block["low"].iat[0], block["high"].iat[0]
    points, root = np.flatnonzero(slot == high), np.arange(len(ids))
    if len(points):
        tree = CountTree(counts[points], sizes[points])
        for i in np.flatnonzero(slot == low):
            near = np.unique(root[points[tree.search(counts[i], sizes[i], float(similarity))]])
            if len(near) > 1 or len(near) and near[0] != root[i]:
                root[np.isin(root, near)] = root[i]
    return pd.DataFrame(stars(ids, root), columns=["src", "dst"], dtype="int64")


def in_tiles(members: DataFrame, tile: int) -> DataFrame:
    """Deal each block's documents into slots of about ``tile`` and pair the slots up.

    Takes ``block, doc_id`` and adds ``slot, low, high``: grouped by ``block, low, high``,
    every two documents of a block are together in some group of at most two slots.
    """
    slots = F.ceil(F.col("n") / tile).cast("int")
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select("block", slots.alias("slots"))
    slot = F.pmod(F.xxhash64("doc_id"), F.col("slots")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("_other")
    placed = members.join(sizes, "block").withColumn("slot", slot).select("block", "doc_id", "slot", partner)
    return placed.select("block", "doc_id", "slot", F.least("slot", "_other").alias("low"), F.greatest("slot", "_other").alias("high"))


def _link(similarity: Fraction, block: pd.DataFrame) -> pd.DataFrame:
    block = block.drop_duplicates("doc_id", ignore_index=True)
    sets = [np.frombuffer(b, U64) for b in block["shingles"]]
    slot, low, high = block["slot"].to_numpy(), block["low"].iat[0], block["high"].iat[0]
    links = link_block(block["doc_id"].to_numpy(), sets, slot == low, slot == high, similarity)
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def link_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), tile: int = 512, most_groups: int | None = None
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents joined by chains of similar pairs.

    ``docs`` has ``doc_id`` and ``text``. Words are runs of non-whitespace, A-Z read as a-z;
    two documents link if their sets of distinct ``width``-word shingles have a Jaccard
    similarity of ``similarity`` or more. ``component_id`` is the smallest ``doc_id`` that
    links reach. Documents without words, NULL texts too, stand alone; rows without a
    ``doc_id`` are left out.

    Equal sets count as one document until the end, so any number of copies costs one row
    each. A block of more than ``tile`` documents is split into pairs of slots that are
    compared as separate groups; no task holds more than two slots.

    The result is exact. ``most_groups`` trades that for disk: a document then meets others
    through that many groups per size class. With 64, each of which stays equal with a chance
    of at least 1/3 in two sets that just link, a link of long documents is missed with a
    chance below 1e-11 if their differences are spread at random.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, mark bigint, mark2 bigint, keys array<bigint>, counts binary"
    profile = docs.mapInArrow(lambda b: _profile(width, similarity, most_groups, b), schema)
    profile.write.parquet(f"{folder}/profile")
    profile = spark.read.parquet(f"{folder}/profile")

    same = ["n_shingles", "mark", "mark2"]
    classes = profile.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")).checkpoint()
    # The keys move once: finding those that are shared and looking up who has them use the same shuffle.
    keys = profile.select("doc_id", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("_last")).where("block < _last")
    pairs = keys.join(shared.drop("_last"), "key").where("block < doc_id").select("block", "doc_id").distinct()
    firsts = classes.select(F.col("first_id").alias("id"))
    pairs = pairs.join(firsts, pairs["doc_id"] == firsts["id"], "left_semi")
    pairs = pairs.select("block", "doc_id").checkpoint()
    members = pairs.union(pairs.select("block", F.col("block").alias("doc_id")).distinct())
    vectors = profile.select("doc_id", "n_shingles", "counts")
    close = in_tiles(members, tile).join(vectors, "doc_id").groupBy("block", "low", "high")
    close = close.applyInPandas(lambda b: _bound(similarity, b), "src bigint, dst bigint").distinct().checkpoint()
    # Every document now belongs to one block, so its set is sent once, not with every key.
    met = close.select(F.col("src").alias("id")).union(close.select("dst"))
    members = connected_components(spark, met, close, f"{folder}/blocks").select(F.col("id").alias("doc_id"), F.col("label").alias("block"))
    placed = in_tiles(members, tile)
    sets = docs.join(members, "doc_id", "left_semi").mapInArrow(lambda b: _sets(width, b), "doc_id bigint, shingles binary")
    blocks = placed.join(sets, "doc_id").groupBy("block", "low", "high")
    links = blocks.applyInPandas(lambda b: _link(similarity, b), "src bigint, dst bigint")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    nodes = links.select(F.col("src").alias("id")).union(links.select("dst"))
    reached = connected_components(spark, nodes, links, f"{folder}/components")
    classes = classes.join(reached.select(F.col("id").alias("first_id"), "label"), "first_id", "left")
    classes = classes.select(*same, F.coalesce("label", "first_id").alias("component_id"))
    labelled = profile.select("doc_id", *same).join(classes, same, "left")
    return labelled.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), most_groups: int | None = None
) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ``doc_id``."""
    linked = link_near_duplicates(docs, width, similarity, most_groups=most_groups).where("component_id < doc_id").select("doc_id")
    return docs.join(linked, "doc_id", "left_anti").select(*docs.columns)
