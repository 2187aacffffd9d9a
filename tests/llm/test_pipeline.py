"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# All texts, the insults and the credential among them, are made up for these tests.
CALM = ["garden", "river", "bread", "window", "paper", "train", "music", "stone", "letter", "cloud"]
RUDE = ["idiot", "stupid", "moron", "scum"]


def prose(r: random.Random, words: int, extra: list[str] = ()) -> list[str]:
    return [r.choice(extra) if extra and r.random() < 0.4 else f"{r.choice(CALM)}{r.randrange(30)}" for _ in range(words)]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """Tables with 60 labelled documents and a few that one stage each must act on."""
    r = random.Random(3)
    question = "which of these seven rivers flows north through three capital cities today"
    rows = [(i, " ".join(prose(r, 40, RUDE if i % 3 == 0 else []))) for i in range(60)]
    clean = " ".join(prose(r, 80))
    rows += [
        (100, " ".join(prose(r, 40, RUDE))),
        (101, clean), (102, clean), (103, clean + " more"),
        (104, " ".join(prose(r, 30)) + f" {question} " + " ".join(prose(r, 30))),
        (105, " ".join(prose(r, 30)) + " password = abcdefgh12 " + " ".join(prose(r, 30))),
        (106, "the cat sat on the garden wall"), (107, None), (108, ""),
    ]
    root = str(tmp_path_factory.mktemp("corpus"))
    documents(rows).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, quality bigint, toxic bigint").write.parquet(f"{root}/labels.parquet")
    items = [(1, question), (2, "The"), (3, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_act_on_their_own_cases_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = ids(docs)
    stages = dict(corpus_pipeline.STAGES)
    assert every - ids(stages["toxicity"](spark, docs, folder)) == {*range(0, 60, 3), 100}
    assert every - ids(stages["near duplicates"](spark, docs, folder)) == {102, 103}
    assert every - ids(stages["benchmark decontamination"](spark, docs, folder)) == {104}
    masked = {r.doc_id: r.text for r in stages["secrets"](spark, docs, folder).collect()}
    changed = {r.doc_id for r in docs.collect() if masked[r.doc_id] != r.text}
    assert changed == {105} and "abcdefgh12" not in masked[105]


def test_the_mix_keeps_texts_and_meets_its_targets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = dict(corpus_pipeline.STAGES)["source mix"](spark, docs, folder).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(texts[i] == t for i, t in zip(mixed.doc_id, mixed.text)) and mixed.doc_id.is_unique
    assert (mixed.taken > 0).all() and not {107, 108} & set(mixed.doc_id)
    by = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 0.5).all()


def test_the_whole_pipeline(spark, folder):
    left = ids(corpus_pipeline.run(spark, folder))
    assert left and not left & {*range(0, 60, 3), 100, 102, 103, 104, 107, 108}
