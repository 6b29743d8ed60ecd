"""Tests that Spark reports return the same rows as their reference SQL does in DuckDB."""

import pytest

from tests.llm.support import run_sql
from tests.support import assert_results_equal
from wavewarden.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "common_lines", "quality_verdicts"]
)
def test_report_matches_reference_sql(spark, medium_data, name):
    expected = run_sql(medium_data, getattr(queries_sql, f"{name.upper()}_SQL"))
    assert_results_equal(getattr(queries, name)(spark, medium_data), expected)
