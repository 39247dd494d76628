import os

import pyarrow.parquet as pq
import pytest

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "digest",
    "label",
    "key",
    "size",
    "rank",
    "row",
    "start",
    "file",
    "a.b",
)


@pytest.fixture(scope="session")
def cluttered():
    """Return a function that adds columns with conflicting names to a DataFrame."""
    return lambda df: df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def documents(frame, cluttered):
    """Build a DataFrame from (id, text) or (id, text, lang, source), plus conflicting columns."""
    return lambda rows: cluttered(frame(DOCUMENT_SCHEMA, list(rows)))


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return {doc["doc_id"]: doc["text"] for doc in sample_docs}


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
