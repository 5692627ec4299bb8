import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents, write_table


@pytest.fixture(scope="session")
def corpora(data_dir, tmp_path_factory):
    return {
        "ordinary": str(data_dir / "sf0.01"),
        "odd": write_table(
            tmp_path_factory.mktemp("odd"),
            "documents",
            edge_case_documents(),
            DOCUMENT_SCHEMA,
        ),
        "empty": write_table(
            tmp_path_factory.mktemp("none"), "documents", [], DOCUMENT_SCHEMA
        ),
    }


@pytest.fixture(params=["ordinary", "odd", "empty"])
def corpus(request, corpora):
    """Return a directory containing `documents.parquet`."""
    return corpora[request.param]
