"""Plan properties that matter at scale: no Python, no Cartesian products, pruned scans."""

import pytest

from starmart.plans import jobs
from worked_example import write_feeds

REPORTS = ["category_sales", "location_sales", "day_totals", "bonus_allocations_by_year", "store_yearly_profit",
           "top_products_by_store", "new_customers_by_month", "unknown_member_share", "fiscal_week_sales"]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("plans")))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, example, name):
    plan = plan_of(getattr(jobs, name)(spark, example))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_dated_reports_prune_the_undated_partition(spark, example):
    plan = plan_of(jobs.category_sales(spark, example))
    assert "PartitionFilters: [isnotnull(sale_year" in plan and "NOT (sale_year" in plan


def test_fact_scan_reads_only_needed_columns(spark, example):
    plan = plan_of(jobs.category_sales(spark, example))
    fact_scans = [line for line in plan.splitlines() if "PartitionFilters: [isnotnull(sale_year" in line]
    assert fact_scans
    read_schema = fact_scans[0].split("ReadSchema:")[1]
    assert "saletotalprofit" in read_schema
    assert "saleunitprice" not in read_schema and "salesheaderid" not in read_schema


def test_reported_store_keys_reach_the_fact_scan(spark, example):
    plan = plan_of(jobs.category_sales(spark, example))
    assert "In(dimstoreid" in plan
