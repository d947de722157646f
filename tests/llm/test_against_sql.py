"""Compare the corpus queries that can be expressed in SQL with their reference queries in DuckDB."""

import pytest

from ladderlake.llm import queries
from tests.support import assert_same_table, run_reference_query

QUERY_NAMES = [
    "substring_dedup",
    "quality_rules",
    "minhash_near_dedup",
    "line_dedup",
    "suffix_dedup",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(
        getattr(queries, name)(spark, data_dir).toArrow(),
        run_reference_query(name, data_dir),
    )
