"""Every query with an exactly specified result must match its reference SQL, run in DuckDB."""

import pytest

from earshot.plans.registry import get_named_queries
from tests.helpers import assert_same_rows, run_sql, find_reference_sql

EXACT_QUERIES = [
    query for query in get_named_queries().values() if find_reference_sql(query)
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_sql(sample_dir, find_reference_sql(query))
    )


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_matches_reference_sql_on_edge_case_data_with_skew_handling(
    strained, awkward_dir, query
):
    assert_same_rows(
        query(strained, awkward_dir), run_sql(awkward_dir, find_reference_sql(query))
    )
