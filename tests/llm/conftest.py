import os

import pyarrow.parquet as pq
import pytest

from tallymill.llm.tokenizing import tokenizer_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def small_dir(generated_dir) -> str:
    return os.path.join(os.path.dirname(generated_dir), "sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_dir) -> list[tuple]:
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def awkward(frame):
    """Return repartitioned edge-case rows with column names that collide with the operators'."""
    colliding_names = [
        "start",
        "end",
        "node",
        "row",
        "key",
        "count",
        "spans",
        "score",
        "ids",
        "_place",
    ]
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in colliding_names)]
    )
    return frame(
        [(*row, *colliding_names) for row in edge_case_rows()], schema
    ).repartition(3)


@pytest.fixture
def no_documents(frame):
    return frame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return tokenizer_path
