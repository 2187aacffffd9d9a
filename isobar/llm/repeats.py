"""Remove every later copy of long repeated strings from a corpus, to the byte.

A string of ``length`` bytes is repeated where its suffix has a previous factor that long: an
earlier suffix, next to it in suffix order, that agrees on so many bytes. Suffixes are ordered
by names of their prefixes, first short ones at sampled positions, then longer ones and the
full length where that leaves doubt; within equal names the previous smaller position is the earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.text import U64, Chunk, Prefixes, chunks
from isobar.session import run_folder

SPANS = "array<struct<start:bigint,end:bigint>>"
STRETCHES = "name bigint, content bigint, doc_id bigint, at bigint, start bigint, end bigint"


def stretches(chunk: Chunk, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``length`` bytes into stretches that equal text cuts alike.

    Each window is named by the ``gram`` bytes in it whose hash is smallest, the first of
    equals. That depends on the window alone, so equal windows have equal names and lie
    equally far from the gram. Neighbours named by the same gram make a stretch. Returns
    names, hashes of the whole stretch, places of the grams, starts and ends; windows never
    cross rows.
    """
    n, span = len(chunk.data), length - gram + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = Prefixes(chunk.data)
    at = np.arange(n - gram + 1)
    names = sums.hashes(at, at + gram)
    least = (names & U64(0xFFFFFFFF00000000)) | at.astype(U64)
    width = 1
    while width < span:  # sliding minimum over ``span`` grams by doubling
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = (least & U64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))[: len(chosen)]
    inside = np.arange(len(chosen)) + length <= chunk.offsets[row + 1]
    opens = np.flatnonzero(inside & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])]))
    closes = np.flatnonzero(inside & np.concatenate([(chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]) | ~inside[1:], [True]]))
    return names[chosen[opens]].view(np.int64), sums.hashes(opens, closes + length).view(np.int64), chosen[opens], opens, closes + length


def _cut(length: int, gram: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            names, content, at, starts, ends = stretches(chunk, length, gram)
            row = np.searchsorted(chunk.offsets, starts, "right") - 1
            shift = chunk.offsets[row]
            columns = [names, content, ids[chunk.first + row], at - shift, starts - shift, ends - shift]
            names = ["name", "content", "doc_id", "at", "start", "end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _sides(length: int, gram: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of each doubtful stretch's gram together with the text to its left and right.

    A window holds its gram and ``length - gram`` bytes more, so at least half of them lie on
    one side. Equal windows therefore share one of the two longer names.
    """
    more = (length - gram + 1) // 2
    for batch in batches:
        for i in range(batch.num_rows):
            data = next(chunks(batch.column("text").slice(i, 1))).data
            sums = Prefixes(data)
            spans = batch.column("spans").slice(i, 1).flatten()
            at, start, end = (spans.field(k).to_numpy() for k in ("at", "start", "end"))
            left, right = at >= more, at + gram + more <= len(data)
            names = [sums.hashes(at[left] - more, at[left] + gram), sums.hashes(at[right], at[right] + gram + more) + U64(1)]
            start, end = np.concatenate([start[left], start[right]]), np.concatenate([end[left], end[right]])
            ids = np.full(len(start), batch.column("doc_id")[i].as_py())
            columns = [np.concatenate(names).view(np.int64), ids, start, end]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["name", "doc_id", "start", "end"])


def _pieces(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the doubtful stretches, named by its full length."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text").slice(i, 1)
            data = next(chunks(text)).data
            sums = Prefixes(data)
            spans = batch.column("spans")[i].as_py()
            at = np.unique(np.concatenate([np.arange(s["start"], s["end"] - length + 1) for s in spans]))
            ids = np.full(len(at), batch.column("doc_id")[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums.hashes(at, at + length).view(np.int64)), pa.array(ids), pa.array(at)], names=["name", "doc_id", "start"]
            )


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            gone = merge_spans(spans.as_py() or [])
            edges = [0, *(x for span in gone for x in span), len(data)]
            texts.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in gone])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(removed, kind)], names=["doc_id", "kept", "removed"]
        )


def remove_repeats(docs: DataFrame, length: int = 100, gram: int = 32) -> DataFrame:
    """``doc_id, kept, removed``: each text without the later copies of repeated strings.

    A byte goes if it lies in any string of ``length`` bytes that also starts earlier, in a
    document with a smaller ``doc_id`` or before it in the same one; overlapping copies
    count. ``removed`` lists the maximal removed runs in bytes (end exclusive), ``kept`` the
    UTF-8 bytes that stay; a cut may split a character. NULL and short texts stay whole,
    rows without a ``doc_id`` are left out. Repeated rows are one text and are cut alike.

    What is shuffled is one small row per stretch of some 35 windows. Stretches that equal
    an earlier one go as a whole; only those that share a gram and half the rest of a window
    with a different one, at the edges of copies, are looked at window by window.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    cut = docs.mapInArrow(lambda b: _cut(length, gram, b), STRETCHES)
    order = Window.partitionBy("name").orderBy("content", "doc_id", "start")
    group = Window.partitionBy("name")
    # The same place of a repeated row is no earlier copy.
    place = F.struct("doc_id", "start")
    copy = (F.lag("content").over(order) == F.col("content")) & (F.lag(place).over(order) != place)
    cut = cut.withColumn("copy", F.coalesce(copy, F.lit(False)))
    cut = cut.withColumn("shared", F.min("content").over(group) != F.max("content").over(group))
    cut.where("copy OR shared").select("doc_id", "at", "start", "end", "copy").write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")

    # The three joins with the texts below share one shuffle of them.
    per_document = lambda df, *fields: df.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("spans"))
    doubtful = per_document(known.where("NOT copy"), "at", "start", "end")
    sides = docs.join(doubtful, "doc_id").mapInArrow(lambda b: _sides(length, gram, b), "name bigint, doc_id bigint, start bigint, end bigint")
    sides = sides.withColumn("n", F.count(F.lit(1)).over(group)).where("n > 1").select("doc_id", "start", "end").distinct()
    windows = docs.join(per_document(sides, "start", "end"), "doc_id")
    windows = windows.mapInArrow(lambda b: _pieces(length, b), "name bigint, doc_id bigint, start bigint")
    earlier = F.lag(place).over(Window.partitionBy("name").orderBy("doc_id", "start")) != place
    windows = windows.withColumn("copy", earlier).where("copy").select("doc_id", "start", (F.col("start") + length).alias("end"))
    copies = per_document(known.where("copy").select("doc_id", "start", "end").union(windows), "start", "end")
    return docs.join(copies, "doc_id", "left").mapInArrow(_remove, f"doc_id bigint, kept binary, removed {SPANS}")
