"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, part int, `set` string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (id, text) pairs, with further columns whose names operators also use inside."""

    def make(rows):
        return spark.createDataFrame([(doc_id, text, 7, "x", None) for doc_id, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    import os

    return os.environ["TOKENIZER_DIR"]
