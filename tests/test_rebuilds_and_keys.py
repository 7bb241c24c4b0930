"""Warehouses follow their feeds; declared keys and report views of the built tables."""

from collections import Counter
from pathlib import Path

from starmart.plans import jobs
from starmart.plans.warehouse import FOREIGN_KEYS, PRIMARY_KEYS
from starmart.schemas import STAGING_SCHEMAS
from starmart.session import scratch_root
from worked_example import feeds_rows, write_feeds


def test_a_changed_feed_changes_the_next_result(spark, tmp_path):
    rows = feeds_rows()
    folder = write_feeds(spark, str(tmp_path / "feeds"), rows)
    before = jobs.build_fact_sales_actual(spark, folder).count()
    assert jobs.warehouse(spark, folder) is jobs.warehouse(spark, folder)
    spark.createDataFrame(rows["stage_sales_detail"][:3], STAGING_SCHEMAS["stage_sales_detail"]).write.mode("overwrite").parquet(
        f"{folder}/stage_sales_detail.parquet")
    assert 0 < jobs.build_fact_sales_actual(spark, folder).count() < before


def test_reports_on_dimensions_build_no_fact(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path / "feeds"), feeds_rows())
    assert jobs.category_margin(spark, folder).count() > 0
    assert "fact_salesactual" not in jobs.dimensions(spark, folder).tables
    assert jobs.warehouse(spark, folder) is jobs.dimensions(spark, folder)


def test_a_build_leaves_no_copies_of_members(spark, tmp_path):
    root = Path(scratch_root(spark).removeprefix("file:"))
    before = set(root.glob("keys-*"))
    jobs.build_warehouse(spark, write_feeds(spark, str(tmp_path / "feeds"))).collect()
    assert root.exists() and set(root.glob("keys-*")) == before


def test_declared_keys(spark, tmp_path):
    rows = feeds_rows()
    folder = write_feeds(spark, str(tmp_path / "feeds"), rows)
    tables = {t: [r.asDict() for r in df.collect()] for t, df in jobs.warehouse(spark, folder).tables.items()}
    got = {(r.table_name, r.column_name): r for r in jobs.check_warehouse_keys(spark, folder).collect()}
    declared = [(t, k, "primary") for t, k in PRIMARY_KEYS.items()] + [(t, c, "foreign") for t, cs in FOREIGN_KEYS.items() for c in cs]
    assert len(got) == len(declared) == 23
    parents = {k: {r[k] for r in tables[t]} for t, k in PRIMARY_KEYS.items()}
    for table, column, kind in declared:
        values = Counter(r[column] for r in tables[table])
        nulls = values.pop(None, 0)
        known = parents.get(column, parents["date_pkey"])
        bad = {v: n for v, n in values.items() if (n > 1 if kind == "primary" else v not in known)}
        r = got[table, column]
        assert (r.key_type, r.row_count, r.null_count, r.violations, r.violating_values) == (
            kind, len(tables[table]), nulls, sum(bad.values()), len(bad)), (table, column)
    assert got["fact_salesactual", "dimsaledateid"].violations > 0  # the Unknown date has no row in the calendar


def test_report_views_equal_their_reports(spark, tmp_path):
    folder = write_feeds(spark, str(tmp_path / "feeds"), feeds_rows())
    for _ in range(2):
        published = {r.view_name: r for r in jobs.publish_report_views(spark, folder).collect()}
    assert set(published) == set(jobs.REPORT_VIEWS)
    for view, report in jobs.REPORT_VIEWS.items():
        expected = report(jobs.warehouse(spark, folder))
        assert (published[view].column_count, published[view].row_count) == (len(expected.columns), expected.count())
        assert sorted(spark.sql(f"SELECT * FROM {view}").collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_channel_targets_count_once_and_last_year_has_no_retention(spark, tmp_path):
    rows = feeds_rows()
    first = rows["stage_reseller"][0]
    rows["stage_reseller"] = [*rows["stage_reseller"], ("RS-TWIN", *first[1:])]  # a made-up second reseller of the same name
    channel = rows["stage_channel"][0][2]
    rows["stage_target_data_channel"] = [(2013, channel, first[-1], 1000), (2013, channel, "Customer Sales", 500), (2015, channel, "x", 9)]
    folder = write_feeds(spark, str(tmp_path / "feeds"), rows)
    assert [(r.channel_name, r.year, r.target_amount) for r in jobs.channel_target_attainment(spark, folder).collect()] == [(channel, 2013, 1500.0)]
    for r in jobs.customer_retention_by_year(spark, folder).collect():
        assert (r.retention_rate is None) == (r.year == 2014)
