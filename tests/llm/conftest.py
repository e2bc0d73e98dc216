"""Sample corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample texts keyed by document id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def labels(corpus_dir):
    """Return the sample labels keyed by document id."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
