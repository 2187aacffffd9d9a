"""Mix the sources of a corpus to target weights, cut at each source's exact budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of non-whitespace characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """Words to take from each source: one row per source in, one row out.

    ``sizes`` has ``source`` (may be NULL) and ``source_size``. Sources in code-point
    order, NULL last, get ``weights`` in turn and split ``share`` times all words. A
    target above ``most_epochs`` times its source stops there and the excess is shared
    again by weight. That ends where every open source takes the same multiple of its
    weight, so ordering the sources by the multiple at which they fill up finds it in
    one pass. Runs over one row per source only.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    ranked = ranked.withColumn("_cap", F.col("source_size") * float(most_epochs))
    everything = Window.partitionBy(F.lit(0))
    fills = Window.partitionBy(F.lit(0)).orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * float(share)
    filled = F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    ranked = ranked.withColumn("_multiple", (budget - filled) / open_weight)
    # The first source, in filling order, that stays open sets the multiple for all after it.
    stays = F.when(F.col("_multiple") * F.col("_weight") <= F.col("_cap"), F.col("_multiple"))
    ranked = ranked.withColumn("_level", F.first(stays, ignorenulls=True).over(fills.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.select(
        "source", "source_size",
        F.when(F.col("_level").isNull(), F.col("_cap")).otherwise(F.least(F.col("_cap"), F.col("_level") * F.col("_weight"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 0,
    rows_per_range: int = 2_000,
) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns
    ``doc_id, source, size, source_size, target, taken``. Every document gets a random
    key hashed from its id, so a rerun takes the same documents. Each source is cut into
    ranges of that key, about ``rows_per_range`` documents each however large the source
    is; sums per range and then sums within a range give each document's place in the
    source. Whole epochs take every document; the last, partial one takes documents in
    key order and cuts the one that crosses the budget, so a source meets its target to
    the word. Empty and NULL texts have size 0 and take nothing; ties in the key go by
    ``doc_id``; repeated rows are cut alike.
    """
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("_key")
    )
    # One compact row per document feeds every later step; the texts are read once.
    sized = sized.repartition("doc_id").checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most_epochs)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    plan = targets.join(sources.select(F.col("source").alias("_s"), "_rows"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    plan = plan.withColumn("_ranges", F.ceil(F.col("_rows") / rows_per_range))

    placed = sized.join(plan, same(sized, plan)).drop(plan["source"])
    unit = (F.col("_key") / F.lit(2.0**64)) + 0.5
    placed = placed.withColumn("_range", F.least(F.floor(unit * F.col("_ranges")), F.col("_ranges") - 1))

    totals = placed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("_s"), F.col("_range").alias("_r"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")
    )
    placed = placed.join(totals, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_offset") + F.sum("size").over(within) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame, weights: list[float], share: float = 1.5, most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, and how many words it takes from each.

    Adds ``size, source_size, target, taken`` of :func:`mix_sources`, replacing columns of these
    names. Documents that the mix takes nothing from are left out. A document taken more than
    once is one row with ``taken`` above its ``size``; repeated rows are taken alike.
    """
    measures = ["size", "source_size", "target", "taken"]
    mixed = mix_sources(docs, weights, share, most_epochs, seed).where("taken > 0")
    mixed = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size")).agg(
        *[F.max(c).alias(f"_{c}") for c in measures[1:]]
    )
    own = docs.drop(*measures)
    same = own["doc_id"].eqNullSafe(F.col("_id")) & own["source"].eqNullSafe(F.col("_source"))
    joined = own.join(mixed, same & (word_count(own["text"]) == F.col("_size")))
    return joined.select(*[own[c] for c in own.columns], *[F.col(f"_{c}").alias(c) for c in measures])
