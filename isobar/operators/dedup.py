"""Version selection and exact-duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_breakers(df: DataFrame, keys: Sequence[str], version: str, tie_breakers: Sequence[str] | None) -> list[Column]:
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c not in keys and c != version]
    return [F.col(c).asc_nulls_last() for c in tie_breakers]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the whole newest row of every key: greatest ``version``, NULL versions last.

    Rows that tie on the version are ordered by ``tie_breakers`` (by default every
    other column), so the pick is deterministic and a rerun writes the same table.
    Planned as ``row_number() = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most one row
    per key, so a key with millions of versions costs no more shuffle than one.
    """
    order = [F.col(version).desc_nulls_last(), *_tie_breakers(df, keys, version, tie_breakers)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
