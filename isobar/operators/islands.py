"""Gaps and islands: chains of consecutive points per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def island_ids(df: DataFrame, series: Sequence[str], step_index: Column) -> DataFrame:
    """Add ``__island``: rows of a series whose integer ``step_index`` values are
    consecutive (each exactly one step after the previous) share an island id.

    Uses ``index - row_number()``, which is constant along a run of consecutive
    indexes: one sort per series and no self-join. A series here is one place's
    hourly rows, bounded by its time span rather than by table size.
    """
    w = Window.partitionBy(*series).orderBy(step_index)
    return df.withColumn("__step", step_index).withColumn("__island", F.col("__step") - F.row_number().over(w))


def gap_sessions(df: DataFrame, series: Sequence[str], t_seconds: Column, max_gap_seconds: int) -> DataFrame:
    """Add ``__session``: per series, ordered by ``t_seconds``, a new session starts when
    the gap to the previous point exceeds ``max_gap_seconds``. The id is the session's
    first ``t_seconds``."""
    w = Window.partitionBy(*series).orderBy(t_seconds)
    prev = F.lag(t_seconds).over(w)
    start = F.when(prev.isNull() | ((t_seconds - prev) > max_gap_seconds), t_seconds)
    running = Window.partitionBy(*series).orderBy(t_seconds).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("__t", t_seconds).withColumn("__start", start).withColumn(
        "__session", F.max("__start").over(running)
    )


def bucketed_gap_sessions(
    df: DataFrame, series: Sequence[str], t_seconds: str, max_gap_seconds: int, bucket_seconds: int = 86_400
) -> DataFrame:
    """:func:`gap_sessions` without gathering a whole series into one task.

    ``df`` holds distinct (series, ``t_seconds``) points. Points are cut into time
    buckets; gaps and running session starts are computed with windows per (series,
    bucket), and the first point of a bucket is stitched to the previous non-empty
    bucket through a per-bucket summary (one row per series and bucket, bounded by the
    time span). Adds ``__session``: the first ``t_seconds`` of the point's session.
    """
    t = F.col(t_seconds)
    b = df.withColumn("__b", F.floor(t / bucket_seconds))
    keys = [*series, "__b"]
    in_bucket = Window.partitionBy(*keys).orderBy(t)
    b = b.withColumn("__prev", F.lag(t).over(in_bucket))

    summary = b.groupBy(*keys).agg(F.min(t).alias("__min"), F.max(t).alias("__max"))
    across = Window.partitionBy(*series).orderBy("__b")
    summary = summary.withColumn("__prev_max", F.lag("__max").over(across))
    first_is_start = F.col("__prev_max").isNull() | ((F.col("__min") - F.col("__prev_max")) > max_gap_seconds)
    summary = summary.withColumn("__first_start", first_is_start)

    b = b.join(summary.select(*keys, "__min", "__first_start"), keys)
    is_start = F.when(
        F.col("__prev").isNull(), F.col("__first_start")
    ).otherwise((t - F.col("__prev")) > max_gap_seconds)
    b = b.withColumn("__start", F.when(is_start, t))
    running = Window.partitionBy(*keys).orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("__local", F.max("__start").over(running))

    last_start = b.groupBy(*keys).agg(F.max("__start").alias("__bucket_start"))
    before = Window.partitionBy(*series).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_start.withColumn("__carry", F.max("__bucket_start").over(before)).select(*keys, "__carry")
    b = b.join(carry, keys)
    return b.withColumn("__session", F.coalesce(F.col("__local"), F.col("__carry"))).drop(
        "__b", "__prev", "__min", "__first_start", "__start", "__local", "__carry"
    )
