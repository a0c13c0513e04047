"""Check that corpus queries with a SQL equivalent return the same rows as that SQL in DuckDB."""

import duckdb
import pytest

from shelfcast.llm import queries, queries_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["line_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, sample_shop, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_shop}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(query(spark, sample_shop), expected)
