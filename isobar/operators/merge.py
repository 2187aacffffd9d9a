"""Key-based upsert of one DataFrame into another, and a preview of its actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise when a key occurs more than once; an upsert would otherwise duplicate it.

    One aggregation with map-side combine; only a single offending key reaches the driver.
    """
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} keys {list(keys)} are not unique, e.g. {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``MERGE`` semantics without a table format: matched keys take the source row whole,
    new keys are inserted, unmatched target rows stay; nothing is deleted.

    Expressed as ``target LEFT ANTI JOIN source-keys UNION source``. Keys match with
    ``=``, so NULL keys never match. Exact only when keys are unique on both sides.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def guarded_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Upsert where a source row only replaces a target row with a smaller version.

    NULL versions lose to any version; on equal versions the target row stays. Used
    when batches can arrive out of order (streams, replays). One shuffle on the key:
    both sides are unioned and the winner per key is a ``row_number() = 1``.
    """
    from pyspark.sql import Window

    cols = target.columns
    u = target.withColumn("__prio", F.lit(1)).unionByName(source.select(*cols).withColumn("__prio", F.lit(0)))
    others = [F.col(c).asc_nulls_last() for c in cols if c not in keys and c != version]
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), F.col("__prio").desc(), *others)
    return u.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(*cols)


def merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str], old_version: str, new_version: str
) -> DataFrame:
    """Per key of either side: ``update``, ``insert`` or ``keep``, with both versions and
    whether an update would replace a newer version with an older one.

    ``source`` and ``target`` carry one row per key with their version columns named
    ``new_version`` and ``old_version``.
    """
    s = source.select(*keys, F.col(new_version).alias("new_stamp"), F.lit(True).alias("__in_s"))
    t = target.select(*keys, F.col(old_version).alias("old_stamp"), F.lit(True).alias("__in_t"))
    j = t.join(s, list(keys), "full_outer")
    action = (
        F.when(F.col("__in_s") & F.col("__in_t"), F.lit("update"))
        .when(F.col("__in_s"), F.lit("insert"))
        .otherwise(F.lit("keep"))
    )
    older = F.coalesce(
        F.col("old_stamp").isNotNull() & F.col("new_stamp").isNotNull() & (F.col("new_stamp") < F.col("old_stamp")),
        F.lit(False),
    )
    return j.select(*keys, action.alias("action"), "old_stamp", "new_stamp", older.alias("older_source"))
