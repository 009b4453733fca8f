"""Small document tables that hold every odd case an operator must define."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, id string, count bigint, group string"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a table of (doc_id, text) with further columns whose names operators use themselves."""
    def make(*rows):
        return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def rows():
    def collect(df, *columns):
        return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)
    return collect
