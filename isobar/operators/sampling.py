"""Reproducible stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCALE = float(2**63)
BLOCK = 1000  # copies of one row that draw together
FEW_COPIES = 100


def _uniform(*cols) -> F.Column:
    # xxhash64 of the inputs mapped to [0, 1): stable across runs and cluster layouts.
    return (F.xxhash64(*cols).cast("double") + F.lit(_SCALE)) / F.lit(2.0 * _SCALE)


def bernoulli_sample_with_floor(df: DataFrame, strata: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; a stratum left empty
    gets exactly one of its rows instead.

    Randomness comes from a hash of the seed, the row's values and its copy number
    among identical rows, so the sample depends only on the data, never on
    partitioning or task order. Each copy draws on its own, a thousand copies at a time.

    Counting copies needs whole rows side by side, so rows that cannot be drawn are left
    out before: hashes alone tell how often the most frequent row occurs, and a row whose
    draws all fail up to that number stays where it is.
    """
    cols = df.columns
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    most = hashed.groupBy("__h").count().agg(F.max("count")).first()[0] or 0

    def hit(copy):
        return _uniform(F.lit(seed), F.col("__h"), copy) < F.lit(fraction)

    # With more copies than that, nearly every row may be drawn.
    drawable = hashed.where(F.exists(F.array(*[F.lit(i) for i in range(1, most + 1)]), hit)) if 0 < most <= FEW_COPIES else hashed
    counted = drawable.groupBy(*cols, "__h").agg(F.count(F.lit(1)).alias("__copies"))
    last_block = F.floor((F.col("__copies") - 1) / BLOCK).cast("int")
    counted = counted.withColumn("__block", F.explode(F.sequence(F.lit(0), last_block)))
    done = F.col("__block") * BLOCK
    copies = F.sequence(done + 1, F.least(F.col("__copies").cast("int"), done + BLOCK))
    picked = counted.withColumn("__k", F.size(F.filter(copies, hit))).where(F.col("__k") > 0)
    sample = picked.withColumn("__rep", F.explode(F.sequence(F.lit(1), F.col("__k")))).select(*cols)

    covered = picked.select(*[F.col(c).alias(f"__covered_{c}") for c in strata]).distinct()
    w = Window.partitionBy(*strata).orderBy(F.col("__h"), *[F.col(c).asc_nulls_last() for c in cols])
    lowest = hashed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    same = [F.col(c).eqNullSafe(F.col(f"__covered_{c}")) for c in strata]
    return sample.unionByName(lowest.join(covered, same, "left_anti").select(*cols))
