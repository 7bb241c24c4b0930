"""Larger tables are dealt out to more tasks, so that no task needs more memory."""

from starmart.plans import clean_sales, cube, facts, jobs, staging
from starmart.session import ROWS_PER_TASK, tasks_for
from worked_example import write_feeds


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_follow_the_rows(spark):
    assert tasks_for(spark, 0) == spark.sparkContext.defaultParallelism
    assert tasks_for(spark, 5000 * ROWS_PER_TASK + 1) == 5001


def test_transactions_are_paired_in_as_many_tasks_as_the_lines_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "tasks_for", lambda *_: 77)
    assert ", 77)" in planned(jobs.products_bought_together(spark, write_feeds(spark, str(tmp_path / "feeds"))))


def test_the_cube_counts_in_as_many_tasks_as_the_sales_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cube, "tasks_for", lambda *_: 77)
    assert ", 77)" in planned(cube.sales_cube(jobs.warehouse(spark, write_feeds(spark, str(tmp_path / "feeds")))))


def test_lines_meet_headers_in_as_many_tasks_as_asked_for(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path / "feeds"))
    feeds, wh = jobs.feeds(spark, folder), jobs.dimensions(spark, folder)
    fact = facts.build_fact_sales_actual(
        feeds["stage_sales_detail"], feeds["stage_sales_header"], wh.dim_product, wh.dim_store, wh.dim_reseller, wh.dim_customer,
        wh.dim_channel, tasks=77)
    assert planned(fact).count(", 77)") == 2


def test_latest_records_are_found_in_as_many_tasks_as_the_feed_needs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clean_sales, "tasks_for", lambda *_: 77)
    lines = jobs.feeds(spark, write_feeds(spark, str(tmp_path / "feeds")))["stage_sales_detail"]
    plan = planned(clean_sales.latest_record(lines, "sales_detail_id"))
    assert ", 77)" in plan and plan.count("Exchange") == 1
