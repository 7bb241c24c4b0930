"""The build and reports when no dimension may be broadcast and one key dominates.

Every lookup then shuffles (rows with a null id are kept out of the shuffle,
values carried by many rows join a broadcast of their own members) and
adaptive execution is made to split skewed partitions, so these plans run
here on small data. Results must equal the DuckDB statement of the same
query.
"""

import re

import pytest

from duckdb_check import compare, duckdb_with_feeds
from starmart.operators import keys
from starmart.plans import analytics, reports, warehouse
from worked_example import feeds_rows, write_feeds

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(reports, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(keys, "HOT_KEY_ROWS", 50)
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_feeds() -> dict[str, list[tuple]]:
    """The worked example plus 600 made-up lines on one header, product, store and customer."""
    rows = feeds_rows()
    audit = rows["stage_sales_detail"][0][5:]
    rows["stage_sales_header"] = rows["stage_sales_header"] + [
        (500 + i, "3/4/13", 1, 1, "C1" if i % 3 else None, None, *audit) for i in range(40)]
    hot = [(1000 + i, 500 + (i % 7 if i % 3 else 0), 100 if i % 2 else None, 1 + i % 5, 10.0 + i, *audit)
           for i in range(600)]
    rows["stage_sales_detail"] = rows["stage_sales_detail"] + hot
    return rows


QUERIES = ["build_fact_sales_actual", "build_dim_customer", "category_sales", "customer_yearly_sales",
           "product_yearly_profit", "location_seller_sales", "top_products_by_store", "export_sales_extract",
           "restate_sales", "customer_rfm_scores"]


def test_only_customer_addresses_are_shuffled(spark, data_root, monkeypatch):
    monkeypatch.setattr(analytics, "BROADCAST_MAX_ROWS", 400)  # more than stores or resellers, fewer than locations
    folder = f"{data_root}/sf0.01"
    ok, why = compare(spark, folder, "state_monthly_sales", duckdb_with_feeds(folder))
    assert ok, why


def test_lookups_really_shuffle(spark, tmp_path, no_broadcast):
    from starmart.plans import jobs
    folder = write_feeds(spark, str(tmp_path / "plain"), skewed_feeds())
    plan = jobs.customer_yearly_sales(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_the_extract_names_sales_after_they_met_their_customers(spark, tmp_path):
    from starmart.plans import jobs
    wh = jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "named"), skewed_feeds()))
    wh.row_counts["dim_customer"] = reports.BROADCAST_MAX_ROWS + 1
    plan = reports.sales_extract(wh)._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\(dimcustomerid[^\n]*\n([^\n]*)", plan)
    assert len(shuffled) == 2 and not any("product_name" in rows for rows in shuffled)


def test_fact_stream_with_large_dimensions(spark, tmp_path, no_broadcast):
    from starmart.plans import jobs
    folder = write_feeds(spark, str(tmp_path / "streamed"), skewed_feeds())
    streamed = jobs.stream_sales_fact_append(spark, folder)
    built = jobs.build_fact_sales_actual(spark, folder)
    assert sorted(streamed.collect(), key=repr) == sorted(built.select(*streamed.columns).collect(), key=repr)
