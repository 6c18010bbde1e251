"""Test that every query with a SQL equivalent returns the same rows as its DuckDB statement."""

import pytest

from marketbars.equivalent_sql import has_statement, load_statement
from marketbars.queries import discover_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}
JOB_QUERY_NAMES = [
    name
    for name, q in QUERIES.items()
    if q.__module__.split(".")[1] in ("plans", "streaming")
]


def check(spark, name, data_dir):
    expected = run_sql(data_dir, load_statement(name))
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in JOB_QUERY_NAMES]
)
def test_query_matches_reference_sql(spark, name, data_dir):
    check(spark, name, data_dir)


@pytest.mark.slow
@pytest.mark.parametrize("name", JOB_QUERY_NAMES)
def test_job_matches_reference_sql(spark, name, awkward_dir):
    check(spark, name, awkward_dir)
