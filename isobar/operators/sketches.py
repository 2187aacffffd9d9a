"""Distinct counts and quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, group: Sequence[str], targets: dict[str, Column]) -> DataFrame:
    """Exact number of distinct non-NULL values per group, all targets in one scan.

    ``targets`` maps an output name to an expression. Each task drops its own repeats
    before the shuffle.
    """
    return df.groupBy(*group).agg(*[F.countDistinct(expr).alias(name) for name, expr in targets.items()])


def quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Per-group approximate quantiles (Greenwald-Khanna sketches merged across tasks).

    The rank error is at most ``n / accuracy``; ``n`` is the exact non-NULL count.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    return df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(value).alias("n"), q.alias("__q"))
