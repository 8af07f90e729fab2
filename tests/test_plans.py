"""Check that every plan with reference SQL returns the same rows as DuckDB."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.plans import PLANS, SQL

# Plans that must return rows even when the input is empty.
NON_EMPTY_PLANS = [
    "change_counts",
    "volume_rollup",
    "sentiment_keyword_report",
    "lake_write_audit_publish",
]


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_matches_sql(
        PLANS[name](spark, small_tables), SQL[name], small_tables, may_be_empty=True
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_using_large_data_code_paths(spark, odd_tables, name):
    assert_matches_sql(PLANS[name](spark, odd_tables), SQL[name], odd_tables)


@pytest.mark.parametrize("name", NON_EMPTY_PLANS)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(PLANS[name](spark, empty_tables), SQL[name], empty_tables)
