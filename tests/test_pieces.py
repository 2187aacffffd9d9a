"""Jobs over whole tables read them in small pieces, so that a task's memory does not grow with the table."""

from __future__ import annotations

import pytest

from isobar.plans import blocks, curated, history
from isobar.plans.common import PIECE

JOBS = [
    history.raw_purge_superseded,
    blocks.latest_per_key_all,
    curated.current_conditions,
    curated.curated_full_rebuild,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_reads_small_pieces(spark, sf001, job):
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    job(spark, sf001)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == PIECE
