"""The log of curated writes replayed: the table at a past moment, and what each run changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar import weather as W
from isobar.functions.timeops import clock
from isobar.operators.dedup import latest_per_key
from isobar.plans.common import new_run, table
from isobar.sinks.tables import balanced, read_table

WRITTEN = "transformado_en"
VALUES = [c for c in W.CURATED_COLUMNS if c not in (*W.KEY, WRITTEN)]


def table_as_of(writes: DataFrame, at) -> DataFrame:
    """The curated table as it stood at ``at``, from its write log.

    A rebuild replaces the whole table, so nothing before the last one counts. Its time is
    looked up first and then filters the scan together with ``at``.
    """
    until = writes.where(F.col(WRITTEN) <= clock(at))
    micros = until.where(F.col("modo") == "rebuild").agg(F.unix_micros(F.max(WRITTEN))).first()[0]
    if micros is not None:
        until = until.where(F.col(WRITTEN) >= F.timestamp_micros(F.lit(micros)))
    return latest_per_key(until.select(*W.CURATED_COLUMNS), W.KEY, WRITTEN)


def curated_history_as_of(spark: SparkSession, root: str, at="2024-03-27 12:00:00") -> DataFrame:
    """The curated table as its readers saw it at ``at``."""
    return table_as_of(table(spark, root, "curated_writes"), at)


def change_feed(writes: DataFrame) -> DataFrame:
    """One row per run and reading that the run inserted, updated or deleted.

    Every write is compared with the last one of its key, unless a rebuild in between had
    removed that. A key that a rebuild did not write again was deleted by it. So each key
    needs only its own writes and the times of the rebuilds, never the whole table.
    """
    writes = writes.dropDuplicates([*W.KEY, WRITTEN])
    runs = writes.groupBy(F.col(WRITTEN).alias("_run")).agg(F.bool_or(F.col("modo") == "rebuild").alias("_whole"))
    # One row per run; the next rebuild after each is found in a single ordered pass over them.
    later = Window.orderBy("_run").rowsBetween(1, Window.unboundedFollowing)
    runs = runs.withColumn("_rebuilt", F.min(F.when(F.col("_whole"), F.col("_run"))).over(later))
    placed = writes.join(runs, F.col(WRITTEN) == F.col("_run"))

    of_key = Window.partitionBy(*W.KEY).orderBy(WRITTEN)
    values = F.struct(*VALUES)
    seen = placed.select(
        *W.KEY, WRITTEN, "_rebuilt", values.alias("_new"), F.lag(values).over(of_key).alias("_old"),
        F.lag("_rebuilt").over(of_key).alias("_gone"), F.lead(WRITTEN).over(of_key).alias("_next"),
    )
    absent = F.col("_old").isNull() | F.coalesce(F.col("_gone") < F.col(WRITTEN), F.lit(False))
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    action = F.when(absent, "insert").when(~same, "update")
    removed = F.col("_rebuilt").isNotNull() & F.coalesce(F.col("_next") > F.col("_rebuilt"), F.lit(True))
    nothing = F.lit(None).cast(T.StructType([W.CURATED_SCHEMA[c] for c in VALUES]))
    change = lambda at, what, new: F.struct(at.alias("changed_at"), what.alias("action"), new.alias("new"))
    both = F.array(
        F.when(action.isNotNull(), change(F.col(WRITTEN), action, F.col("_new"))),
        F.when(removed, change(F.col("_rebuilt"), F.lit("delete"), nothing)),
    )
    changes = seen.select(*W.KEY, F.explode(F.array_compact(both)).alias("c")).select("c.changed_at", "c.action", *W.KEY, "c.new.*")
    return changes.select("changed_at", "action", *[c for c in W.CURATED_COLUMNS if c != WRITTEN])


def curated_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What every transform run changed, written so that one run's folder can be read alone."""
    path = f"{new_run(spark, 'curated_change_feed')}/changes"
    feed = change_feed(table(spark, root, "curated_writes"))
    balanced(feed, "changed_at").write.partitionBy("changed_at").parquet(path)
    return read_table(spark, path, feed.schema)


# --- reference SQL (DuckDB dialect) -------------------------------------------------

CURATED_AS_OF_SQL = f"""
WITH w AS (SELECT * FROM curated_writes WHERE transformado_en <= TIMESTAMPTZ '2024-03-27 12:00:00+00'),
     r AS (SELECT max(transformado_en) AS t FROM w WHERE modo = 'rebuild')
SELECT DISTINCT {", ".join("w." + c for c in W.CURATED_COLUMNS)} FROM w, r
WHERE (r.t IS NULL OR transformado_en >= r.t)
  AND transformado_en = (SELECT max(v.transformado_en) FROM w v WHERE v.ciudad = w.ciudad AND v.timestamp_hora = w.timestamp_hora)
"""
