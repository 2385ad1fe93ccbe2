import pytest

from tests.llm.corpora import COLLIDING_COLUMNS_DDL, make_edge_case_rows


@pytest.fixture
def odd_docs(frame):
    return frame(COLLIDING_COLUMNS_DDL, make_edge_case_rows())


@pytest.fixture
def docs_of(frame):
    """Return a factory that builds a documents DataFrame from a dict of texts keyed by document ID."""
    return lambda texts: frame("doc_id long, text string", texts.items())
