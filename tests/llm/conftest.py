"""Helpers for the text operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with extra columns whose names operators use themselves."""

    def build(rows, **more):
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string, key string, id string"
        full = [(i, t, more.get("lang"), None, len(t or ""), "extra", "extra", "extra") for i, t in rows]
        return spark.createDataFrame(full, schema)

    return build
