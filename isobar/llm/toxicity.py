"""Score texts for toxicity with class-conditional Kneser-Ney word models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import ALPHANUMERIC, U64, chunks, mix, words

SLOT_BITS = 20
# Pairs are told apart within a slot, so 2**43 names are enough; one number then holds both.
PAIR_BITS = 43
FEATURES = ["overall", "strongest", "strongest_three"]


def _slots(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> U64(64 - SLOT_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each word after each preceding word, in ordinary and in toxic texts.

    ``name`` stands for the two words and ends in the slot of the second. Names come once per
    chunk of text; whoever adds up the rows has to bring those of one name together.
    """
    schema = pa.schema([(name, pa.int64()) for name in ("name", "ordinary", "toxic")])
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for chunk in chunks(batch.column("text")):
            _, _, rows, hashed = words(chunk, ALPHANUMERIC)
            if not len(hashed):
                continue
            before = np.concatenate([[U64(0)], hashed[:-1]])
            before[rows[:-1][np.diff(rows) > 0]] = 0
            pair = mix(before + mix(hashed + U64(1))) >> U64(64 - PAIR_BITS)
            name, which = np.unique((pair << U64(SLOT_BITS)).astype(np.int64) | _slots(hashed), return_inverse=True)
            label = np.repeat(toxic[chunk.first : chunk.last], np.diff(rows))
            uses = [np.bincount(which[label == c], minlength=len(name)) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (name, *uses)], schema=schema)


def count_words(marked: DataFrame) -> np.ndarray:
    """Uses in ordinary and in toxic texts, and distinct preceding words, per word slot.

    ``marked`` has ``text`` and ``toxic``. A preceding word counts once over all texts.
    """
    rows = marked.select("text", "toxic").mapInArrow(_count, "name bigint, ordinary bigint, toxic bigint")
    uses = [F.sum(c).alias(c) for c in ("ordinary", "toxic")]
    slot = F.col("name").bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).alias("slot")
    table = rows.groupBy("name").agg(*uses).groupBy(slot).agg(*uses, F.count(F.lit(1)).alias("contexts")).toArrow()
    dense = np.zeros((3, 1 << SLOT_BITS), np.int64)
    for row, name in zip(dense, ("ordinary", "toxic", "contexts")):
        row[table["slot"].to_numpy()] = table[name].to_numpy()
    return dense


def kneser_ney(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Word probabilities of one class, with modified Kneser-Ney discounts.

    Counts of 1, 2 and more each lose their own discount, estimated from how many words
    have each count; what they lose goes to the ``backoff`` distribution.
    """
    total = counts.sum()
    if not total:
        return backoff
    n = [max(1, int((counts == k).sum())) for k in (1, 2, 3, 4)]
    spread = n[0] / (n[0] + 2 * n[1])
    discounts = np.array([0.0] + [min(max(k - (k + 1) * spread * n[k] / n[k - 1], 0.0), k) for k in (1, 2, 3)])
    kept = counts - discounts[np.minimum(counts, 3)]
    return kept / total + (1 - kept.sum() / total) * backoff


def log_ratios(ordinary: np.ndarray, toxic: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Log of toxic over ordinary probability per word slot, over one shared backoff."""
    shared = (contexts + 0.5) / (contexts.sum() + 0.5 * len(contexts))
    return np.log(kneser_ney(toxic, shared) / kneser_ney(ordinary, shared)).astype(np.float32)


def _measure(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ratio = model.value
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            _, _, rows, hashed = words(chunk, ALPHANUMERIC)
            value = ratio[_slots(hashed)]
            sums = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
            out = np.zeros((3, len(rows) - 1))
            out[0] = (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(rows), 1)
            for i in np.flatnonzero(np.diff(rows)):
                own = value[rows[i] : rows[i + 1]]
                top = own if len(own) <= 3 else np.partition(own, len(own) - 3)[-3:]
                out[1, i], out[2, i] = top.max(), top.mean()
            kept = batch.slice(chunk.first, chunk.last - chunk.first).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, out)], names=[*kept.schema.names, *FEATURES])


@dataclass
class ToxicityModel:
    """Log ratios per word slot, and the logistic weights that turn features into a score."""

    ratios: np.ndarray
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row; whole texts, NULL as empty."""
        measured = measure(docs.select("doc_id", "text"), self.ratios, "doc_id bigint")
        logit = sum((F.col(f) * w for f, w in zip(FEATURES, self.weights)), F.lit(self.intercept))
        return measured.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def measure(docs: DataFrame, ratios: np.ndarray, schema: str) -> DataFrame:
    """Length-normalised log ratios of the whole text, its strongest word and three words."""
    shipped = docs.sparkSession.sparkContext.broadcast(ratios)
    schema = ", ".join([schema, *(f"{f} double" for f in FEATURES)])
    return docs.mapInArrow(lambda batches: _measure(shipped, batches), schema)


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 200_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0/1) marks.

    One word model per class is counted over all of these texts but a fifth, or about
    ``most_labels`` of them if that is less; those set how the ratios add up to a score.
    Toxic texts are mostly ordinary prose, so besides the ratio over all words the score
    weighs the most telling words. Words are hashed to 2**20 slots: that bounds what
    reaches the driver and the tasks, not what is counted. Without labels of both kinds
    every score is the share of toxic labels (0 without labels).
    """
    marks = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    parts = 1 << 30
    share = min(0.2, most_labels / max(1, marks.count()))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(parts)) < int(share * parts)
    # The labels may be as many as the texts, so only the bounded part is sent whole to every task.
    ratios = log_ratios(*count_words(docs.select("doc_id", "text").join(marks.where(~calibrates).hint("merge"), "doc_id")))

    marked = docs.select("doc_id", "text").join(F.broadcast(marks.where(calibrates)), "doc_id")
    held = measure(marked.select("text", "toxic"), ratios, "toxic int").checkpoint()
    seen = {r["toxic"]: r["count"] for r in held.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        both = marks.agg(F.avg("toxic")).first()[0] or 0.0
        odds = min(max(both, 1e-9), 1 - 1e-9)
        return ToxicityModel(ratios, [0.0] * len(FEATURES), float(np.log(odds / (1 - odds))))
    points = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(held)
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50).fit(points)
    return ToxicityModel(ratios, [float(w) for w in fitted.coefficients], float(fitted.intercept))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents scored below ``threshold``; columns stay as they are."""
    scored = train(docs, labels).score(docs).where(F.col("score") >= threshold).select("doc_id")
    return docs.join(scored, "doc_id", "left_anti").select(*docs.columns)
