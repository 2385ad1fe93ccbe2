"""Shared pytest fixtures.

A test marked ``query("name")`` gets that query's result as ``answer`` for each ``data_dir``. Small Spark jobs spend most
of their time waiting, so the queries of all selected tests start up front in background threads, and those tests run last.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.queries import catalog
from cupel.runtime import create_literal_df
from cupel.sources.tables import Lakehouse
from tests.made_up import write_extract
from tests.support import QueryResult, create_local_session
from tests.worked_example import write_worked_example

_OPTIONAL_EXTRACTS = (
    ["dirty"] if os.path.isdir(f"{os.environ['TEST_DATA_DIR']}/odd") else []
)


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "query(name): the query whose result the answer fixture holds"
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: _get_query_key(item) is not None)


def _get_query_key(item) -> tuple[str, str] | None:
    marker = item.get_closest_marker("query")
    return (marker.args[0], item.callspec.params["data_dir"]) if marker else None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def extracts(tmp_path_factory):
    root = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "dirty": f"{root}/odd",
        "worked": write_worked_example(tmp_path_factory.mktemp("worked")),
        "odd": write_extract(tmp_path_factory.mktemp("odd")),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(params=["medium", "odd", "empty", *_OPTIONAL_EXTRACTS])
def data_dir(request, extracts):
    return extracts[request.param]


@pytest.fixture(scope="session", autouse=True)
def pending_answers(request, spark, extracts):
    queries = catalog()

    def run_query(name: str, extract: str) -> QueryResult:
        return QueryResult.of(queries[name](spark, extracts[extract]))

    pool = ThreadPoolExecutor(6)
    query_keys = dict.fromkeys(filter(None, map(_get_query_key, request.session.items)))
    yield {query_key: pool.submit(run_query, *query_key) for query_key in query_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request, data_dir, pending_answers):
    return pending_answers[_get_query_key(request.node)].result()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: create_literal_df(spark, rows, ddl)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lakehouse"))
