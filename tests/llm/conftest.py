import duckdb
import hypothesis
import pytest

from lumatile.sources.tables import table_path
from tests.support.sessions import get_sample_folder

# Disable deadlines: Spark runs alongside the tests, so per-example timings are unreliable.
hypothesis.settings.register_profile("beside_spark", deadline=None)
hypothesis.settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def corpus_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a DuckDB connection with the sample corpus tables registered as views."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(corpus_dir, name)}'"
        )
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return dict(
        corpus.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
