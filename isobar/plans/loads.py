"""The log of raw loads: what arrived late, and what the raw table really holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import parse_stamp
from isobar.plans.common import raw, table


def late_arrivals(loads: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Loads that arrived after a later-stamped load of the same place.

    The greatest stamp so far is a running maximum in order of arrival. Arrivals are cut
    into ranges of ``range_seconds``: one row per place and range carries the maximum
    onward, so a busy place is spread over as many tasks as it has ranges. Loads that
    arrive at the same moment do not precede each other; unreadable stamps take no part.
    """
    usable = loads.where(parse_stamp(F.col(W.VERSION)).isNotNull()).select(
        "load_id", "ciudad", W.VERSION, "arrived_at", "n_rows", F.unix_micros("arrived_at").alias("_at")
    )
    usable = usable.withColumn("_range", F.floor(F.col("_at") / (range_seconds * 1_000_000)))
    ranges = usable.groupBy("ciudad", "_range").agg(F.max(W.VERSION).alias("_newest"))
    earlier = Window.partitionBy("ciudad").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("ciudad", "_range", F.max("_newest").over(earlier).alias("_carried"))
    before = Window.partitionBy("ciudad", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = usable.withColumn("_within", F.max(W.VERSION).over(before))
    newest = F.greatest("_within", "_carried")  # ignores a NULL
    behind = F.unix_seconds(parse_stamp(F.col("newest_before"))) - F.unix_seconds(parse_stamp(F.col(W.VERSION)))
    return (
        within.join(ranges, ["ciudad", "_range"])
        .withColumn("newest_before", newest)
        .where(F.col("newest_before") > F.col(W.VERSION))
        .select("load_id", "ciudad", W.VERSION, "arrived_at", "n_rows", "newest_before", behind.alias("seconds_behind"))
    )


def raw_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Logged loads that came out of order, and how far behind they were."""
    return late_arrivals(table(spark, root, "raw_loads"))


def load_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the load log reports against rows that the raw table holds, per place and load day.

    Both sides are counted in one aggregation, which no join has to match afterwards.
    """
    day = F.substring(W.VERSION, 1, 10).alias("load_day")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    logged = table(spark, root, "raw_loads").select(
        "ciudad", day, one.alias("n_loads"), F.coalesce("n_rows", none).alias("logged_rows"), none.alias("stored_rows")
    )
    stored = raw(spark, root).select("ciudad", day, none.alias("n_loads"), none.alias("logged_rows"), one.alias("stored_rows"))
    counts = ["n_loads", "logged_rows", "stored_rows"]
    both = logged.unionByName(stored).groupBy("ciudad", "load_day").agg(*[F.sum(c).alias(c) for c in counts])
    return both.withColumn("missing_rows", F.col("logged_rows") - F.col("stored_rows"))


# --- reference SQL (DuckDB dialect) -------------------------------------------------

# Brute force over all pairs of a place's loads: fine for a test-sized log.
LATE_ARRIVALS_SQL = """
WITH l AS (SELECT *, try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S') AS t FROM raw_loads
           WHERE regexp_full_match(cargado_en_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(cargado_en_utc, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
SELECT a.load_id, a.ciudad, a.cargado_en_utc, a.arrived_at, a.n_rows, max(b.cargado_en_utc) AS newest_before,
       CAST(epoch(max(b.t)) - epoch(any_value(a.t)) AS BIGINT) AS seconds_behind
FROM l a JOIN l b ON a.ciudad = b.ciudad AND b.arrived_at < a.arrived_at
GROUP BY a.load_id, a.ciudad, a.cargado_en_utc, a.arrived_at, a.n_rows
HAVING max(b.cargado_en_utc) > a.cargado_en_utc
"""
LOAD_LOG_RECONCILIATION_SQL = """
SELECT ciudad, load_day, CAST(sum(l) AS BIGINT) AS n_loads, CAST(sum(r) AS BIGINT) AS logged_rows,
       CAST(sum(s) AS BIGINT) AS stored_rows, CAST(sum(r) - sum(s) AS BIGINT) AS missing_rows
FROM (SELECT ciudad, substr(cargado_en_utc, 1, 10) AS load_day, 1 AS l, coalesce(n_rows, 0) AS r, 0 AS s FROM raw_loads
      UNION ALL SELECT ciudad, substr(cargado_en_utc, 1, 10), 0, 0, 1 FROM raw_weather)
GROUP BY ciudad, load_day
"""
