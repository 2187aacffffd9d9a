"""The corpus operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import collocations, decontamination, languages, metric_tree, mixing, near_duplicates, passages, repeats, resampling, secrets, toxicity
from isobar.session import configure, load_table, run_folder

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return load_table(spark, root, name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents whose labels were never looked at.
    """
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.train(docs, labels.where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _joined_spans(found: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(found, one))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: how many of each kind, and where."""
    docs = _table(spark, root, "documents")
    found = secrets.scan_blobs(spark, docs, "doc_id", "text", run_folder(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = _joined_spans(F.col("findings"))
    return found.select(
        F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS, share=1.5, most_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside passages that a benchmark text also has."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths or more."""
    return near_duplicates.link_near_duplicates(_table(spark, root, "documents"), width=3, similarity=Fraction(9, 10))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without later copies of hundred-byte strings."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"), length=100)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best inner products for every twentieth embedding, in 64ths."""
    table = _table(spark, root, "embeddings")
    vectors = table.select("vec_id", metric_tree.quantized(F.col("embedding"), 64).alias("vector"))
    return metric_tree.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Four fifths of the documents, drawn to resemble those labelled as good."""
    good = _table(spark, root, "labels").where("quality = 1")
    return resampling.resample(_table(spark, root, "documents"), good, fraction=0.8)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has, with four fifths of the words alike."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_phrases(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the documents that were never learned from.
    """
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    told = languages.train(docs.where(~held_out)).predict(docs)
    return told.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")
