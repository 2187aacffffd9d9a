"""The daily run: its result, and the same tables after a stop at any step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from isobar import weather as W
from isobar.plans import curated as C
from isobar.plans import daily as D
from isobar.plans.common import curated, raw
from isobar.sinks.tables import read_table
from tests.oracle import assert_same


def test_matches_reference_sql(spark, any_root):
    assert_same(D.daily_refresh(spark, any_root), any_root, D.CURATED_AFTER_DAILY_RUN_SQL)


@pytest.fixture()
def tables(spark, sf001, tmp_folder):
    """Copies of the raw and curated tables, and a run over them."""
    responses = spark.read.parquet(f"{sf001}/api_responses.parquet")

    def build(name, chosen=responses):
        paths = [os.path.join(tmp_folder, name, t) for t in ("raw", "curated")]
        raw(spark, sf001).write.partitionBy(W.DAY).parquet(paths[0])
        curated(spark, sf001).write.partitionBy(W.DAY).parquet(paths[1])
        run = lambda: D.refresh(spark, chosen, *paths, os.path.join(tmp_folder, name, "run"), W.SAMPLE_CLOCK)
        rows = lambda: [sorted(map(repr, read_table(spark, p, s).collect())) for p, s in zip(paths, (W.RAW_SCHEMA, W.CURATED_SCHEMA))]
        return run, rows

    return build


@pytest.mark.parametrize("module,step", [(D, "append"), (C, "upsert_table")])
def test_a_stopped_run_ends_like_an_unbroken_one(tables, monkeypatch, module, step):
    run, whole = tables("whole")
    assert run()
    again, rows = tables("stopped")

    def stop(df, path, *args):  # half of the batch is in the table, or none of the merge
        if step == "append":
            df.where(F.col("hora") < 11).write.mode("append").partitionBy(W.DAY).parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(module, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            again()
    assert rows() != whole()
    assert again() and rows() == whole()
    assert again() and rows() == whole()  # a completed run changes nothing more


def test_a_batch_without_rows_changes_neither_table(spark, sf001, tables):
    failed = spark.read.parquet(f"{sf001}/api_responses.parquet").where("http_status <> 200")
    run, rows = tables("empty", failed)
    before = rows()
    assert not run() and rows() == before
