"""Scan every version of every file for secrets, each distinct content once per rule version."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.session import run_folder

# Kind, pattern, the group whose length counts, and its least length. Order breaks ties.
RULES = [
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
RULES_VERSION = "1"
FINDINGS = "array<struct<start:bigint,end:bigint,kind:string>>"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points, ordered by start, then rule.

    Each rule takes leftmost, non-overlapping matches, then drops those that are too short.
    """
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        # Runs of hex digits are common in prose; one C-level search for a long one is not.
        if kind == "hex":
            pattern = rf"[0-9a-f]{{{least},}}"
        for m in re.compile(pattern, re.ASCII).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    for batch in batches:
        found = [
            [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text.as_py() or "")]
            for text in batch.column("_text")
        ]
        keep = [i for i, f in enumerate(found) if f]
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob").take(pa.array(keep, pa.int64())), pa.array([found[i] for i in keep], kind)],
            names=["blob", "findings"],
        )


def scan_blobs(
    spark: SparkSession, files: DataFrame, path: str, text: str, ledger: str, rules_version: str = RULES_VERSION
) -> DataFrame:
    """Findings of every row of ``files``, through a ledger of scanned contents.

    ``files`` holds one row per version of a file: a ``path`` column that names the
    version and its ``text``; rows without a path are left out, repeated rows stay. A content's address is the SHA-256 of its text (NULL as empty). ``ledger``
    is a folder with two tables, ``scanned`` (blob, rules_version) and ``findings``, both
    append-only. Contents already scanned under ``rules_version`` are skipped; of the rest
    one version each is scanned. Findings are appended before the contents are marked, so
    a stop in between only scans them again, and reading takes one row per content.
    Returns ``path, blob, findings`` for all rows, an empty list where nothing was found.
    """
    address = F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob")
    files = files.where(F.col(path).isNotNull())
    addressed = files.select(F.col(path).alias("path"), address).checkpoint()
    scanned = _table(spark, f"{ledger}/scanned", "blob string, rules_version string")
    done = scanned.where(F.col("rules_version") == rules_version).select("blob")
    # Copies meet as (address, path) rows only, combined before the shuffle; no text moves here.
    unseen = addressed.groupBy("blob").agg(F.min("path").alias("path")).join(done, "blob", "left_anti").checkpoint()
    texts = files.select(F.col(path).alias("path"), address, F.col(text).alias("_text")).join(unseen, ["path", "blob"])
    texts = texts.select("blob", "_text")
    found = texts.mapInArrow(_scan, f"blob string, findings {FINDINGS}")
    found.withColumn("rules_version", F.lit(rules_version)).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.lit(rules_version).alias("rules_version")).write.mode("append").parquet(f"{ledger}/scanned")

    findings = _table(spark, f"{ledger}/findings", f"blob string, findings {FINDINGS}, rules_version string")
    findings = findings.where(F.col("rules_version") == rules_version).select("blob", "findings").dropDuplicates(["blob"])
    return addressed.join(findings, "blob", "left").select(
        "path", "blob", F.coalesce("findings", F.from_json(F.lit("[]"), FINDINGS)).alias("findings")
    )


def _table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """An append-only table, empty before its first write."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(folder)
    there = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
    return spark.read.schema(schema).parquet(folder) if there else spark.createDataFrame([], schema)


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping findings by one mask.

    Other columns, and texts without findings, stay as they are; rows without a
    ``doc_id`` stay unscanned.
    """
    spark = docs.sparkSession
    found = scan_blobs(spark, docs, "doc_id", "text", run_folder(spark, "secret_ledger"))
    found = found.where(F.size("findings") > 0).dropDuplicates(["path", "blob"])
    here = (docs["doc_id"] == found["path"]) & (F.sha2(docs["text"], 256) == found["blob"])
    # Each step appends the text between the last secret and this one, then the mask.
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))
    text = docs["text"]

    def step(done, f):
        between = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(f["start"] - done["at"], F.lit(0)).cast("int"))
        out = F.when(f["start"] >= done["at"], F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], f["end"]).alias("at"))

    end = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(found["findings"].isNull(), text).otherwise(F.aggregate(found["findings"], start, step, end))
    columns = [clean.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return docs.join(found, here, "left").select(*columns)
