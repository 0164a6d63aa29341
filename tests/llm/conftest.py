from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(test_data) -> list[dict]:
    """Return the sf0.001 documents plus edge cases, including null and duplicate IDs."""
    return (
        pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pylist()
        + make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    """Write ``corpus`` as three Parquet files and return the data directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    (output_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(corpus[part::3], DOCUMENT_SCHEMA),
            output_dir / f"documents.parquet/{part}.parquet",
        )
    return str(output_dir)
