"""Language prediction on texts that the model has not seen."""

from __future__ import annotations

import random

import numpy as np

from isobar.llm import languages

# Made-up vocabularies that share some words.
WORDS = {"aa": ["laka", "tomi", "the", "keno", "ruda"], "bb": ["schrum", "pfelt", "the", "würg", "tzach"], "cc": ["éoua", "çelle", "the", "ïque", "oix"]}


def sentences(spark, seed, n):
    r = random.Random(seed)
    rows = [(i, " ".join(r.choices(WORDS[lang], k=r.randrange(4, 60))), lang) for i, lang in enumerate(r.choices(list(WORDS), k=n))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_unseen_texts(spark):
    model = languages.train(sentences(spark, 1, 400))
    new = sentences(spark, 2, 300).withColumnRenamed("lang", "score")
    got = new.withColumnRenamed("score", "truth").join(model.predict(new), "doc_id").collect()
    assert len(got) == 300 and sum(r.lang == r.truth for r in got) >= 295 and all(0 <= r.score <= 1 for r in got)
    long = spark.createDataFrame([(1, "würg pfelt " * 200_000), (1, "laka"), (None, "12 !?"), (2, None), (3, "")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.lang, r.accepted) for r in model.predict(long).collect() if r.doc_id != 1) == [
        (0, "und", False), (2, "und", False), (3, "und", False)
    ]
    assert {r.lang for r in model.predict(long).where("doc_id = 1").collect()} == {"aa", "bb"}


def test_little_to_learn_from(spark):
    docs = sentences(spark, 3, 5)
    assert {tuple(r) for r in languages.train(docs.limit(0)).predict(docs).select("lang", "score").collect()} == {("und", 0.0)}
    one = languages.train(docs.selectExpr("doc_id", "text", "'aa' AS lang"))
    assert {tuple(r) for r in one.predict(docs).select("lang", "score").collect()} == {("aa", 1.0)}
    assert one.predict(docs.limit(0)).count() == 0


def test_unsure_texts_are_not_accepted():
    r = np.random.default_rng(4)
    labels = r.integers(0, 2, 2_000)
    strength = r.uniform(0, 3, 2_000)
    right = r.random(2_000) < 1 / (1 + np.exp(-4 * strength))
    logits = np.zeros((2_000, 2))
    logits[np.arange(2_000), np.where(right, labels, 1 - labels)] = strength
    sharpness, least = languages.calibrate(logits, labels, 0.99)
    chance = 1 / (1 + np.exp(-sharpness * strength))
    assert 3 < sharpness < 5.5 and 0.5 < least < 1 and right[chance >= least].mean() >= 0.99
