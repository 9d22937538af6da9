"""A session for the corpus operators' tests, and small helpers to build their tables."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a document table from texts, or from (id, text) pairs, with columns that operators ignore."""

    def build(rows):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(i, text, f"s{i % 3}" if i and i % 5 else None, 1.0, "x") for i, text in pairs]
        return spark.createDataFrame(full, "doc_id bigint, text string, source string, score double, ids string")

    return build
