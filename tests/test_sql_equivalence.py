"""Every query with equivalent SQL returns what DuckDB computes from the same feeds."""

import pytest

from duckdb_check import compare, duckdb_with_feeds
from starmart.plans import jobs
from starmart.plans.sql_statements import available

QUERIES = [name for name in available() if hasattr(jobs, name)]


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_with_feeds(sf001)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_statements(spark, sf001, duck, name):
    ok, why = compare(spark, sf001, name, duck)
    assert ok, why


ODD_QUERIES = ["build_fact_sales_actual", "category_sales", "bonus_allocations_by_year", "check_primary_keys",
               "check_foreign_keys", "dedupe_sales_lines", "unknown_member_share", "calendar_us_holidays",
               "store_target_attainment", "resolve_target_channels"]
