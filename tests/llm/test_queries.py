"""Test the predefined queries against their reference SQL and on empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from marketbars.equivalent_sql import has_statement, load_statement
from marketbars.llm.__main__ import QUERIES, main
from tests.comparison import assert_same_rows

TABLES = ["documents", "embeddings", "pages", "conversations"]


@pytest.mark.parametrize("name", [*filter(has_statement, QUERIES)])
def test_query_matches_reference_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.register(table, pq.read_table(f"{sample_dir}/{table}.parquet"))
    expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, name):
    for table in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    main([name, "--inputs", str(tmp_path), "--output", str(tmp_path / "result")], spark)
    assert len(pq.read_table(tmp_path / "result")) == 0
