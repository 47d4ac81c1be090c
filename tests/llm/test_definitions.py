"""Validate the corpus queries against their reference SQL definitions."""

import pytest

from reeltrack.definitions import get_definition_sql
from reeltrack.llm import queries
from tests.comparing import assert_same, run_sql

QUERIES_BY_NAME = {
    "quality_counts": queries.quality_verdicts,
    "near_duplicate_groups": queries.near_duplicate_groups,
    "benchmark_matches": queries.benchmark_matches,
    "texts_without_boilerplate": queries.texts_without_boilerplate,
    "unigram_scores": queries.language_model_scores,
}


@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_query_matches_reference_sql_on_defined_columns(spark, sample, name):
    expected = run_sql(sample, get_definition_sql(name))
    assert expected.num_rows
    assert_same(
        QUERIES_BY_NAME[name](spark, sample).select(expected.schema.names), expected
    )
