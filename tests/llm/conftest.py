from __future__ import annotations

import os

import pytest

from lumbung.llm.byte_bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def documents(spark):
    """A small table of documents with copies, junk and texts in four languages."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
