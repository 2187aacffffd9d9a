"""Mine frequent phrases whose words belong together, counting word pairs in direct-address tiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.text import U64, Prefixes, chunks, mix, word_bounds

RANKS = 1 << 13  # units and words that get an id by frequency
TILE = 1 << 10  # ids on each side of a tile
SLOT_BITS = 25  # at least 2**25 slots, one bit each, tell which phrases can be frequent
NAME_BITS = 36  # of a phrase's 64-bit name, those it is counted by; the first 12 are its part
CHUNK = 1 << 20  # bytes of text counted at a time
HELD = 64 << 20  # bytes of spelled phrases a task adds up before it hands them on; an eighth for names
SHARE = 32 << 20  # bytes of text whose phrases are counted in one shuffled partition

_SPACE = np.ones(256, bool)
_SPACE[[32, 9, *b".,;:!?", 10, 11, 12, 13]] = False
_BREAKS = np.zeros(256, np.int64)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices of ``data`` one after the other, and where each begins."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds


@dataclass
class Words:
    """A chunk's words in lower case with one space after each; ``piece`` numbers the runs a phrase cannot leave."""

    data: np.ndarray
    bounds: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    sums: Prefixes

    def names(self, size: int, langs: np.ndarray) -> np.ndarray:
        """A 64-bit name for the phrase of ``size`` words that starts at each word."""
        n = max(0, len(self.row) - size + 1)
        return mix(self.sums.hashes(self.bounds[:n], self.bounds[size : size + n] - 1) + langs[self.row[:n]])


def _words(chunk) -> Words:
    starts, ends, rows = word_bounds(chunk, _SPACE)
    data, bounds = _gather(np.append(_LOWER[chunk.data], np.uint8(32)), starts, ends - starts + 1)
    data[bounds[1:] - 1] = 32
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[chunk.data])])
    return Words(data, bounds, breaks[starts] + row, row, Prefixes(data))


def _lang_names(langs: pa.Array) -> np.ndarray:
    """One 64-bit value per row, equal for equal languages."""
    coded = langs.dictionary_encode()
    values = [int.from_bytes(v.encode() + b"\1", "little") % ((1 << 61) - 1) for v in coded.dictionary.to_pylist()]
    return mix(np.array([*values, 0], U64))[coded.indices.to_numpy(zero_copy_only=False)]


def count_pairs(left: np.ndarray, right: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of every distinct pair, and how often it occurs.

    ``left`` and ``right`` hold ids by frequency, ``RANKS`` where there is none; ``names``
    tell pairs apart that lack an id. Pairs are dealt to tiles of ``TILE`` x ``TILE`` ids. A
    well-filled tile is counted in an array that the pair addresses directly, everything
    else as sorted coordinates.
    """
    places, counts = [], []
    side = RANKS // TILE
    ranked = np.flatnonzero((left < RANKS) & (right < RANKS))
    tile = (left[ranked] // TILE) * side + right[ranked] // TILE
    full = np.bincount(tile, minlength=side * side) >= TILE * TILE // 32
    for t in np.flatnonzero(full):
        at = ranked[tile == t]
        cell = (left[at] % TILE) * TILE + right[at] % TILE
        found = np.bincount(cell, minlength=TILE * TILE)
        place = np.zeros(TILE * TILE, np.int64)
        place[cell] = at
        used = np.flatnonzero(found)
        places.append(place[used])
        counts.append(found[used])
    sparse = np.ones(len(names), bool)
    sparse[ranked[full[tile]]] = False
    rest = np.flatnonzero(sparse)
    _, first, found = np.unique(names[rest], return_index=True, return_counts=True)
    return np.concatenate([*places, rest[first]]), np.concatenate([*counts, found])


@dataclass
class Frequent:
    """What the tasks know of the frequent phrases of one length: a bit for each of ``2**bits``
    hashed slots that holds one, and the names of the most frequent, sorted, with their ranks."""

    bits: int
    slots: np.ndarray
    top: np.ndarray
    rank: np.ndarray

    def may_be(self, names: np.ndarray) -> np.ndarray:
        slot = (names >> U64(64 - self.bits)).astype(np.int64)
        return (self.slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)

    def ids(self, names: np.ndarray) -> np.ndarray:
        if not len(self.top):
            return np.full(len(names), RANKS)
        names = names >> U64(64 - NAME_BITS)
        at = np.minimum(np.searchsorted(self.top, names), len(self.top) - 1)
        return np.where(self.top[at] == names, self.rank[at], RANKS)


def frequent(named: DataFrame) -> Frequent:
    """Rank phrases (``name, f``) by frequency.

    At most ``RANKS`` names reach the driver, and 8 to 16 bits per phrase, so that few
    others share a slot with one.
    """
    slot_bits = min(NAME_BITS, max(SLOT_BITS, (8 * named.count()).bit_length()))
    slot = F.shiftrightunsigned("name", NAME_BITS - slot_bits) + 1  # Spark's bitmaps begin at 1
    bits = named.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    slots = np.zeros(1 << (slot_bits - 3), np.uint8)
    for part, packed in zip(*(bits.toArrow()[c].to_pylist() for c in ("part", "bits"))):
        slots[(part - 1) * 4096 : part * 4096] = np.frombuffer(packed, np.uint8)
    top = named.orderBy(F.desc("f"), "name").limit(RANKS).toArrow()["name"].to_numpy().view(U64)
    order = np.argsort(top)
    return Frequent(slot_bits, slots, top[order], order)


def _added_up(tables: Iterator[pa.Table], keys: list[str], most: int) -> Iterator[pa.Table]:
    """Add up the uses ``f`` of equal keys over as many tables as fit in ``most`` bytes."""
    total = lambda held: pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([("f", "sum")]).rename_columns({"f_sum": "f"})
    held: list[pa.Table] = []
    for table in tables:
        held.append(table)
        if sum(t.nbytes for t in held) > most:
            held = [total(held)]
            if held[0].nbytes > most // 2:
                yield held.pop()
    if held:
        yield total(held)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end."""
    change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]]).astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch], size: int, levels: list[Frequent]) -> Iterator[pa.RecordBatch]:
    """Names of the phrases of ``size`` words whose parts may all be frequent, with their uses.

    A row holds all names of one part: their other 24 bits as ``high`` and ``low``, and a byte of uses
    for each. A name with more uses is listed again.
    """

    def counted() -> Iterator[pa.Table]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK):
                w, langs = _words(chunk), _lang_names(batch.column("lang").slice(chunk.first, chunk.last - chunk.first))
                names = w.names(size, langs)
                if size == 1:
                    names, found = np.unique(names, return_counts=True)
                else:
                    parts, ones, n = w.names(size - 1, langs), w.names(1, langs), len(names)
                    may = levels[-1].may_be(parts)
                    whole = np.flatnonzero((w.piece[:n] == w.piece[size - 1 :][:n]) & may[:n] & may[1 : n + 1])
                    place, found = count_pairs(levels[-1].ids(parts[whole]), levels[0].ids(ones[whole + size - 1]), names[whole])
                    names = names[whole[place]]
                if len(names):
                    yield pa.table({"name": names >> U64(64 - NAME_BITS), "f": found.astype(np.int64)})

    for table in _added_up(counted(), ["name"], HELD // 8):
        names, f = table["name"].to_numpy(), table["f"].to_numpy()
        order = np.argsort(names)
        f = f[order]
        times = (f + 126) // 127
        names = np.repeat(names[order], times)
        uses = np.full(len(names), 127, np.int8)
        uses[np.cumsum(times) - 1] = f - 127 * (times - 1)
        part = (names >> U64(24)).astype(np.int32)
        runs = _runs(part)
        columns = (names >> U64(16)).astype(np.uint8).view(np.int8), names.astype(np.uint16).view(np.int16), uses
        lists = [pa.ListArray.from_arrays(pa.array(runs), pa.array(c)) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(part[runs[:-1]]), *lists], names=["part", "high", "low", "f"])


def _spell(batches: Iterator[pa.RecordBatch], levels: list[Frequent]) -> Iterator[pa.RecordBatch]:
    """Phrases that may be frequent, spelled out, with their uses; and all words of each language, as an empty phrase.

    A row holds all phrases of one part and language, one per line.
    """

    def spelled() -> Iterator[pa.Table]:
        for batch in batches:
            langs = batch.column("lang")
            for chunk in chunks(batch.column("text"), CHUNK):
                w, lang_names = _words(chunk), _lang_names(langs.slice(chunk.first, chunk.last - chunk.first))
                rows, found = np.unique(w.row, return_counts=True)
                out = [(rows, np.zeros(len(rows), U64), pa.array([""] * len(rows), pa.string()), found)]
                for size, level in enumerate(levels, 1):
                    names = w.names(size, lang_names)
                    may = np.flatnonzero((w.piece[: len(names)] == w.piece[size - 1 :][: len(names)]) & level.may_be(names))
                    names, first, found = np.unique(names[may], return_index=True, return_counts=True)
                    at = may[first]
                    data, bounds = _gather(w.data, w.bounds[at], w.bounds[at + size] - 1 - w.bounds[at])
                    phrases = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
                    out.append((w.row[at], names, phrases, found))
                for row, names, phrases, found in out:
                    part = (names >> U64(52)).astype(np.int32)
                    yield pa.table({"part": part, "lang": langs.take(pa.array(chunk.first + row)), "phrase": phrases, "f": found.astype(np.int64)})

    for table in _added_up(spelled(), ["part", "lang", "phrase"], HELD):
        if not len(table):
            continue
        table = table.sort_by([(c, "ascending") for c in ("part", "lang", "f")])  # equal uses side by side compress well
        part, lang, phrase, f = (table[c].combine_chunks() for c in ("part", "lang", "phrase", "f"))
        runs = _runs(part.to_numpy(), lang.dictionary_encode().indices.to_numpy())
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(runs), phrase), "\n")
        first = pa.array(runs[:-1])
        yield pa.RecordBatch.from_arrays(
            [part.take(first), lang.take(first), lines, pa.ListArray.from_arrays(pa.array(runs), f)], names=["part", "lang", "phrases", "f"]
        )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that ``_spell`` packed, each with the sum of its uses."""

    def unpacked() -> Iterator[pa.Table]:
        for batch in batches:
            phrases = pc.split_pattern(batch.column("phrases"), "\n")
            langs = batch.column("lang").take(pc.list_parent_indices(phrases))
            yield pa.table({"lang": langs, "phrase": phrases.flatten(), "f": batch.column("f").flatten()})

    for table in _added_up(unpacked(), ["lang", "phrase"], HELD):
        yield from table.to_batches()


def _ratio(f: Column, left: Column, right: Column, scale: int) -> Column:
    """``scale * f / (left + right)`` rounded down, in decimals that hold every product."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(scale).cast("decimal(10,0)") * wide(f), wide(left) + wide(right))


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Uses of every frequent phrase (``lang, phrase, f, size``), and of all words per language (``lang, n``).

    A phrase can only be frequent if both the words before its last and those after its
    first are, so each length is counted over the places the one before leaves. Its
    frequent units are ranked anew, and a longer phrase is a pair of such a unit and a word.
    Phrases are first counted by short hashed names, which can only add uses; those that reach
    ``least`` are then counted by their words. Tasks add up their own counts and shuffle them
    packed, one row per part of the names, which takes a third of the room of a row each.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    # Packed rows are small for what they hold, so the text decides how many partitions they need.
    shares = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE + 1
    levels: list[Broadcast] = []
    for size in range(1, longest + 1):
        packed = texts.mapInArrow(
            lambda b, size=size, known=tuple(levels): _count(b, size, [l.value for l in known]),
            "part int, high array<tinyint>, low array<smallint>, f array<tinyint>",
        )
        named = packed.repartition(shares, "part").select("part", F.inline(F.arrays_zip("high", "low", "f")))
        named = named.groupBy("part", "high", "low").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        level = named.selectExpr("part * 16777216L + (high & 255) * 65536 + (low & 65535) as name", "f").checkpoint()
        levels.append(context.broadcast(frequent(level)))
    packed = texts.mapInArrow(lambda b: _spell(b, [l.value for l in levels]), "part int, lang string, phrases string, f array<bigint>")
    spelled = packed.repartition(shares, "part").mapInArrow(_unpack, "lang string, phrase string, f bigint")
    counted = spelled.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    counted = counted.select("lang", "phrase", "f", size.alias("size")).where((F.col("f") >= least) | (F.col("size") == 0)).checkpoint()
    return counted.where("size > 0"), counted.where("size = 0").select("lang", F.col("f").alias("n"))


def mine_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2_000, scale: int = 2_000_000, covered: tuple[int, int] = (80, 100)
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language whose words belong together.

    ``docs`` has ``lang`` (NULL reads as ``und``) and ``text`` (NULL as empty); repeated rows
    count again. Words are lower-cased (A-Z) and phrases stay between punctuation marks and
    line ends. A phrase is cut in two where it holds together least: ``score`` is ``scale * a
    / (l + r)``, with its own uses ``a`` (at least ``least``) and those of both parts. Phrases
    that mostly (``covered``, a fraction) occur inside one longer phrase are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all words of the language.
    """
    phrases, totals = count_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    several = phrases.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), "size", words.alias("words"))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    uses = phrases.select("lang", "phrase", "f")
    cuts = cuts.join(uses.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(uses.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("score", _ratio(F.col("a"), F.col("l"), F.col("r"), scale))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("lang", joined(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    part, whole = covered
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    inside = F.coalesce(wide("longer") * whole >= wide("a") * part, F.lit(False))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~inside).join(totals, "lang")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
