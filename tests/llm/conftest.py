"""Helpers of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with columns the operators must ignore."""

    def build(rows):
        full = [(i, t, None, f"s{i % 3}" if i is not None and i % 4 else None, 0, "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, keys string")

    return build
