import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, Document, TextGenerator


@pytest.fixture(scope="session")
def documents(sample_dir):
    """Return sample documents plus synthetic ones: each edge case twice and one very long text."""
    sample_docs = [
        Document(**row)
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    synthetic_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        TextGenerator(1).text(40_000),
    ]
    return sample_docs + [
        Document(10**12 + index, text, None, None, None)
        for index, text in enumerate(synthetic_texts)
    ]


@pytest.fixture(scope="session")
def corpus_dir(documents, tmp_path_factory):
    """Return a corpus directory with ``documents`` split round-robin across three Parquet files."""
    table_dir = tmp_path_factory.mktemp("corpus") / "documents.parquet"
    table_dir.mkdir()
    for part in range(3):
        table = pa.Table.from_pylist([row._asdict() for row in documents[part::3]])
        pq.write_table(table, table_dir / f"{part}.parquet")
    return str(table_dir.parent)


@pytest.fixture(scope="session")
def is_clean(sample_dir):
    """Map each labelled sample document's id to whether it is of good quality."""
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] == 1 for row in labels}
