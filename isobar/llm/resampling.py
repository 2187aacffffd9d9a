"""Draw documents that resemble a target set, by importance weights over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import NOT_SPACE, U64, chunks, mix, words

SLOT_BITS = 16


def _grams(chunk) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's words and word pairs, and the row each belongs to.

    Words keep their punctuation, so symbol noise and shouting differ from prose.
    """
    _, _, rows, hashed = words(chunk, NOT_SPACE)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    pair = mix(mix(hashed[:-1]) + hashed[1:])
    together = row[:-1] == row[1:]
    slots = np.concatenate([hashed, pair[together]]) >> U64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate([row, row[:-1][together]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            slots, row = _grams(chunk)
            totals[0] += np.bincount(slots, minlength=1 << SLOT_BITS)
            totals[1] += np.bincount(slots[target[chunk.first + row]], minlength=1 << SLOT_BITS)
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], names=["slot", "raw", "target"])


def _weigh(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ratio = model.value
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            slots, row = _grams(chunk)
            n = chunk.last - chunk.first
            weight = np.bincount(row, ratio[slots], minlength=n) if len(row) else np.zeros(n)
            ids = batch.column("doc_id").slice(chunk.first, n)
            yield pa.RecordBatch.from_arrays([ids, pa.array(weight)], names=["doc_id", "log_weight"])


def resample(docs: DataFrame, target: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """``doc_id, log_weight, draw``: a sample of ``fraction`` of the documents, without repeats.

    ``target`` holds the ``doc_id`` of exemplary documents. The weight of a text is the
    ratio of its probability under the n-gram model of the target to that under the model
    of all texts; both are counted over every document. ``draw`` is the log weight plus
    Gumbel noise hashed from ``doc_id`` and ``seed``, and the largest draws are taken, which
    samples in proportion to weight. Empty and NULL texts weigh 1; rows without a
    ``doc_id`` are left out. Without a target all weights are 1.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    # The target may be as large as the corpus, so it is never sent whole to every task.
    marks = target.select("doc_id", F.lit(True).alias("target")).distinct().hint("merge")
    # Counts per slot of all texts and of the target; adding them up never moves a text.
    everything = docs.select(F.lit(False).alias("target"), "text").mapInArrow(_count, "slot bigint, raw bigint, target bigint")
    exemplary = docs.join(marks, "doc_id").select("target", "text").mapInArrow(_count, "slot bigint, raw bigint, target bigint")
    counts = everything.select("slot", "raw", F.lit(0).cast("bigint").alias("target")).union(
        exemplary.select("slot", F.lit(0).cast("bigint").alias("raw"), "target")
    )
    table = counts.groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    raw, aim = np.ones(1 << SLOT_BITS), np.ones(1 << SLOT_BITS)
    raw[table["slot"].to_numpy()] += table["raw"].to_numpy()
    aim[table["slot"].to_numpy()] += table["target"].to_numpy()
    ratio = np.log(aim / aim.sum()) - np.log(raw / raw.sum()) if aim.max() > 1 else np.zeros_like(raw)
    model = context.broadcast(ratio)

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = docs.mapInArrow(lambda b: _weigh(model, b), "doc_id bigint, log_weight double")
    drawn = drawn.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    total = drawn.count()
    wanted = int(round(total * fraction))
    if not 0 < wanted < total:
        return drawn if wanted else drawn.limit(0)
    # Quantiles bracket the smallest draw that is taken; only draws in between are ranked.
    share = 1 - wanted / total
    low, high = drawn.agg(F.percentile_approx("draw", [max(0.0, share - 1e-3), min(1.0, share + 1e-3)], 10_000)).first()[0]
    above = drawn.where(F.col("draw") > high)
    rest = wanted - above.count()
    edge = drawn.where((F.col("draw") <= high) & (F.col("draw") >= low)).orderBy(F.desc("draw"), "doc_id").limit(rest)
    return above.union(edge)
