"""Turn the documents of a tables folder into a training mix, one written stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.llm.decontamination import without_contaminated
from isobar.llm.mixing import take_mix
from isobar.llm.near_duplicates import without_near_duplicates
from isobar.llm.queries import SOURCE_WEIGHTS
from isobar.llm.secrets import redact
from isobar.llm.toxicity import without_toxic
from isobar.session import configure, load_table, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, lets pass."""
    return without_toxic(docs, load_table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no ten-word passage with the folder's benchmark."""
    return without_contaminated(docs, load_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the final mix, with how many words it takes from each."""
    return take_mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` table.

    Each stage's result is written below the shared folder and read back, so a lost
    executor repeats part of one stage only, and every stage's output can be inspected.
    """
    configure(spark)
    folder = run_folder(spark, "corpus_pipeline")
    docs = load_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
