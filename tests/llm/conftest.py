"""Small document tables for the operator tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a document table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
