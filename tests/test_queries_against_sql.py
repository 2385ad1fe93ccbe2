"""Tests that each query returns the same rows as its DuckDB reference SQL, where one is defined."""

import inspect
import re
from pathlib import Path

import pytest

from cupel.queries import catalog
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in catalog().items()
}


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, id=name, marks=pytest.mark.query(name))
        for name, sql in SQL_BY_QUERY.items()
        if sql
    ],
)
def test_query_matches_reference_sql(answer, data_dir, sql):
    assert_matches_sql(answer, data_dir, sql)


def test_every_query_without_reference_sql_has_dedicated_test():
    source = "".join(
        file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("test_*.py")
    )
    assert {name for name, sql in SQL_BY_QUERY.items() if not sql} == set(
        re.findall(r'mark\.query\("(\w+)"\)', source)
    )


def test_every_query_has_docstring_and_standard_signature():
    for query in catalog().values():
        assert query.__doc__ and list(inspect.signature(query).parameters) == [
            "spark",
            "data_dir",
        ]
