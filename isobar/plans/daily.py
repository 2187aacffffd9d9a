"""The whole daily run: ingest the landed responses, then curate today's readings.

A run keeps a journal in its folder. Started again with the same folder after a stop, it
goes on where it was, and both tables end as if it had never stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.functions.timeops import local_date_text
from isobar.plans import curated as C
from isobar.plans import ingest as I
from isobar.plans.common import curated, import_days, new_run, raw, table
from isobar.sinks.tables import append, read_table, write_json_snapshot

JOURNAL = "step string, value string"


def journal(spark: SparkSession, folder: str) -> dict[str, str]:
    """Steps that the run in ``folder`` has completed, a handful at most."""
    try:
        return {r["step"]: r["value"] for r in spark.read.schema(JOURNAL).parquet(f"{folder}/journal").collect()}
    except AnalysisException:
        return {}


def _note(spark: SparkSession, folder: str, step: str, value: str = "") -> None:
    spark.createDataFrame([(step, value)], JOURNAL).coalesce(1).write.mode("append").parquet(f"{folder}/journal")


def refresh(spark: SparkSession, responses: DataFrame, raw_path: str, curated_path: str, folder: str, as_of) -> bool:
    """Append one batch to the raw table, then merge today's newest readings into the curated one.

    The merge begins only after the append is complete. The journal in ``folder`` tells a
    rerun how far the run came: a batch is staged once, an append that stopped halfway is
    completed to exactly one copy, and repeating the merge gives the same table. Returns
    False, with both tables as they were, if no response yielded rows.
    """
    done, stamp = journal(spark, folder), I.stamp_text(as_of)
    if "staged" not in done:
        batch_path, _ = I.prepare_batch(spark, responses, folder, as_of)
        _note(spark, folder, "staged", batch_path)
    else:
        batch_path = done["staged"]
    batch = read_table(spark, batch_path, W.RAW_SCHEMA)
    if batch.isEmpty():
        return False
    if "appended" not in done:
        if "appending" in done:
            I.resume_ingest(spark, batch, raw_path, folder, stamp)
        else:
            write_json_snapshot(batch, f"{folder}/snapshot")
            I.rows_before(spark, batch, raw_path, folder, stamp)
            _note(spark, folder, "appending")
            append(batch, raw_path, W.DAY)
        _note(spark, folder, "appended")
    if "merged" not in done:
        C.upsert_table(spark, C.build_rebuild_rows(read_table(spark, raw_path, W.RAW_SCHEMA), as_of), curated_path)
        _note(spark, folder, "merged")
    return True


def daily_refresh(spark: SparkSession, root: str, as_of=W.SAMPLE_CLOCK) -> DataFrame:
    """The curated table after the daily run over the landed responses.

    The given tables are never changed: the days that the run reads or rewrites are copied
    to its folder first.
    """
    folder, today = new_run(spark, "daily_refresh"), local_date_text(as_of, W.TIMEZONE)
    raw_path, curated_path = f"{folder}/raw_weather", f"{folder}/curated_weather"
    readings, target = raw(spark, root), curated(spark, root)
    import_days(readings, raw_path, [today])
    # Today's keys lie on today's rows, except where a row's day disagrees with its hour.
    strays = target.where(F.col(W.HOUR).startswith(today)).select(W.DAY).distinct().collect()
    days = C.matching_partitions(target, C.today_readings(readings, as_of), [today])
    others = import_days(target, curated_path, {*days, *(r[0] for r in strays)})
    refresh(spark, table(spark, root, "api_responses"), raw_path, curated_path, folder, as_of)
    return read_table(spark, curated_path, W.CURATED_SCHEMA).unionByName(others)


# --- reference SQL (DuckDB dialect) -------------------------------------------------

CURATED_AFTER_DAILY_RUN_SQL = C.TODAY_MERGED_INTO_CURATED_SQL.replace(
    "FROM raw_weather", f"FROM (SELECT * FROM raw_weather UNION ALL SELECT * FROM ({I.WEATHER_INGEST_ROWS_SQL}))"
)
