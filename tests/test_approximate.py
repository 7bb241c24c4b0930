"""Approximate queries against brute-force exact answers on the same fact."""

import bisect

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.reports import products, sales, stores


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_customers_within_five_percent(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    customers = wh.dim_customer.select("dimcustomerid", "customerid")
    exact = {
        (r.store_name, r.year): r.n
        for r in sales(wh).filter("dimstoreid <> -1 AND dimcustomerid <> -1")
        .join(stores(wh), "dimstoreid").join(customers, "dimcustomerid")
        .groupBy("store_name", "year").agg(F.count_distinct("customerid").alias("n")).collect()
    }
    got = jobs.approx_distinct_customers_by_store_year(spark, sf001).collect()
    assert {(r.store_name, r.year) for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_customers - exact[(r.store_name, r.year)]) <= 0.05 * exact[(r.store_name, r.year)]


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    amounts = {}
    for r in wh.fact_salesactual.join(products(wh), "dimproductid").select("product_category", "salesamount") \
            .collect():
        amounts.setdefault(r.product_category, []).append(r.salesamount)
    got = {r.product_category: r for r in jobs.approx_line_amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(amounts)
    for category, values in amounts.items():
        row, lines = got[category], len(values)
        assert row.lines == lines
        present = sorted(v for v in values if v is not None)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in present
            low, high = bisect.bisect_left(present, value) + 1, bisect.bisect_right(present, value)
            target = q * lines
            assert low - 0.01 * lines <= target <= high + 0.01 * lines + 1, (category, q)
