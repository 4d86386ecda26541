import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, export_tables, table


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Export three copies of each edge-case text, with IDs that include the minimum and maximum int64 values."""
    texts = EDGE_CASE_TEXTS * 3
    ids = [-(2**63), 2**63 - 1, *range(-5, len(texts) - 7)]
    sources = [(None, "", "é", "Z", "a")[i % 5] for i in range(len(texts))]
    return export_tables(
        tmp_path_factory.mktemp("odd-corpus"), documents=table(texts, ids, sources)
    )


@pytest.fixture(params=["sample_exports", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
