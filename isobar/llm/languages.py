"""Tell the language of texts from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.text import LOWER_VALUES, U64, Chunk, Prefixes, chunks

SLOT_BITS = 13
SIZES = (2, 3, 4)
UNKNOWN = "und"

# Everything but letters reads as one byte, so subwords know where a word begins and ends.
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
VALUES = np.where(_LETTERS, LOWER_VALUES, LOWER_VALUES[32])


def subwords(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per subword size the slots of all subwords, and where each row's subwords begin and end."""
    sums = Prefixes(chunk.data, VALUES)
    for size in SIZES:
        starts = np.arange(max(0, len(chunk.data) - size + 1))
        slots = (sums.hashes(starts, starts + size) >> U64(64 - SLOT_BITS)).astype(np.int64)
        first = np.minimum(chunk.offsets[:-1], len(slots))
        yield slots, first, np.maximum(first, chunk.offsets[1:] - size + 1)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each slot among a text's subwords, as packed numbers."""
    for batch in batches:
        for chunk in chunks(batch.column("text"), 1 << 20):
            bags = np.zeros((chunk.last - chunk.first, 1 << SLOT_BITS), np.float32)
            for slots, first, last in subwords(chunk):
                for bag, a, b in zip(bags, first, last):
                    bag += np.bincount(slots[a:b], minlength=len(bag))
            bags /= np.maximum(bags.sum(axis=1, keepdims=True), 1)
            lang = batch.column("lang").slice(chunk.first, len(bags))
            yield pa.RecordBatch.from_arrays([lang, pa.array([b.tobytes() for b in bags], pa.binary())], names=["lang", "bag"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def descend(bags: np.ndarray, labels: np.ndarray, classes: int, size: int = 16, epochs: int = 30, rate: float = 20.0) -> np.ndarray:
    """Weight of every slot for every class: embeddings times output layer, fitted by gradient descent."""
    rng = np.random.default_rng(0)
    embedding = rng.normal(0, 0.1, (bags.shape[1], size)).astype(np.float32)
    output = rng.normal(0, 0.1, (size, classes)).astype(np.float32)
    truth = np.eye(classes, dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 32)):
            hidden = bags[rows] @ embedding
            error = (_softmax(hidden @ output) - truth[rows]) / len(rows)
            back = bags[rows].T @ (error @ output.T)
            output -= step / size * (hidden.T @ error)
            embedding -= step * back
    return embedding @ output


def calibrate(logits: np.ndarray, labels: np.ndarray, precision: float) -> tuple[float, float]:
    """Sharpness under which the probabilities fit ``labels`` best, and the least probability to accept.

    Accepted texts of the calibration set are right at least ``precision`` of the time.
    """
    if not len(labels):
        return 1.0, 0.5
    rows = np.arange(len(labels))
    sharpness = min(2.0 ** np.arange(-3, 6, 0.25), key=lambda s: -np.log(_softmax(s * logits)[rows, labels] + 1e-9).sum())
    chance = _softmax(sharpness * logits)
    order = np.argsort(-chance.max(axis=1), kind="stable")
    right = np.cumsum(chance.argmax(axis=1)[order] == labels[order]) / (rows + 1)
    good = np.flatnonzero(right >= precision)
    least = chance.max(axis=1)[order[good[-1]]] if len(good) else 1.0
    return float(sharpness), float(min(least, 0.5) if len(good) and good[-1] == len(rows) - 1 else least)


@dataclass
class LanguageModel:
    """Learned languages, the weight of each subword slot for them, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    sharpness: float
    least: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id, lang, score, accepted`` for every row of ``docs``; other columns are ignored.

        ``score`` is the calibrated probability of ``lang``; below the model's least
        probability a text is not ``accepted``. Without letters (NULL and empty texts too),
        or without any learned language, ``lang`` is ``und`` and ``score`` 0. Repeated rows
        give repeated results.
        """
        shipped = docs.sparkSession.sparkContext.broadcast(self)
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        key = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
            lambda batches: _predict(shipped.value, batches), f"doc_id {key}, lang string, score double, accepted boolean"
        )


def _predict(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        for chunk in chunks(batch.column("text"), 1 << 20):
            n = chunk.last - chunk.first
            sums, count = np.zeros((n, len(model.languages))), np.zeros(n)
            for slots, first, last in subwords(chunk):
                count += last - first
                for k in range(len(model.languages)):
                    so_far = np.concatenate([[0.0], np.cumsum(model.weights[slots, k], dtype=np.float64)])
                    sums[:, k] += so_far[last] - so_far[first]
            known = batch.column("letters").slice(chunk.first, n).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(n, len(names) - 1), np.zeros(n)
            if model.languages:
                chance = _softmax(model.sharpness * sums / np.maximum(count, 1)[:, None])
                best, score = np.where(known, chance.argmax(axis=1), best), np.where(known, chance.max(axis=1), 0.0)
            else:
                known[:] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(chunk.first, n), pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score >= model.least))],
                names=["doc_id", "lang", "score", "accepted"],
            )


def train(docs: DataFrame, most_texts: int = 2_000, precision: float = 0.99) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without either are left out.

    The classifier is fitted on at most about ``most_texts`` whole texts, the same number of
    each language where it has them, chosen by a hash of ``doc_id``. A fifth of them set the
    calibration. What reaches the driver is one vector of hashed subword shares per text.
    """
    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0), np.float32), 1.0, 1.0)
    languages, parts = sorted(sizes), 1 << 30
    limits = F.create_map(*[F.lit(x) for l in languages for x in (l, int(min(1.0, most_texts / len(languages) / sizes[l]) * parts))])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(parts)) < limits[F.col("lang")])
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    part = chosen.select("text", F.concat(F.when(calibrates, "+").otherwise("-"), "lang").alias("lang"))
    table = part.mapInArrow(_bags, "lang string, bag binary").toArrow()
    marked = table["lang"].to_pylist()
    bags = np.frombuffer(b"".join(table["bag"].to_pylist()), np.float32).reshape(len(marked), 1 << SLOT_BITS)
    labels = np.searchsorted(np.array(languages), np.array([m[1:] for m in marked], str)) if marked else np.zeros(0, np.int64)
    held = np.array([m[0] == "+" for m in marked], bool)
    weights = descend(bags[~held], labels[~held], len(languages))
    return LanguageModel(languages, weights, *calibrate(bags[held] @ weights, labels[held], precision))
