import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """Return the sample corpus texts keyed by document ID."""
    table = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"], strict=True)))


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force the code paths used when lookup tables are too large to broadcast."""
    monkeypatch.setattr("sprintgauge.llm.corpus.MAX_BROADCAST_ROWS", 0)
