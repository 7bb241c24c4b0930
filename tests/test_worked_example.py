import pytest

from starmart.plans import jobs
from worked_example import write_feeds


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("example")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(x):
    return pytest.approx(x, rel=1e-9)


def test_dimensions(spark, example):
    assert jobs.build_dim_location(spark, example).count() == 5
    assert jobs.build_dim_customer(spark, example).count() == 2
    assert rows(jobs.build_dim_store(spark, example), "storename") == [
        ("Store Number 10",), ("Store Number 21",), ("Store Number 5",), ("Unknown",)]


def test_sales_fact(spark, example):
    fact = jobs.build_fact_sales_actual(spark, example)
    assert fact.count() == 10
    line2 = fact.filter("salesdetailid = 2").first()
    assert (line2.salesamount, line2.saleunitprice, line2.saleextendedcost, line2.saletotalprofit) == (
        91, 45.25, 60.0, 30.5)
    line10 = fact.filter("salesdetailid = 10").first()
    assert (line10.dimsaledateid, line10.dimchannelid) == (-1, -1)
    stores = {r.sourcestoreid: r for r in jobs.build_dim_store(spark, example).collect()}
    line4 = fact.filter("salesdetailid = 4").first()
    assert line4.dimlocationid == stores[2].dimlocationid
    assert line4.dimcustomerid != -1


def test_category_margin(spark, example):
    assert rows(jobs.category_margin(spark, example), "product_category", "avg_margin") == [
        ("Accessories", 40.0), ("Apparel", 50.0), ("Unknown", -1.0)]


def test_list_profit_attainment_and_bonus(spark, example):
    comparisons = rows(jobs.sales_comparisons(spark, example), "store_name", "target_year", "sales_profits")
    assert comparisons == [("Store Number 10", 2013, 100.0), ("Store Number 10", 2014, 40.0),
                           ("Store Number 21", 2013, 60.0), ("Store Number 21", 2014, 120.0)]
    pct = rows(jobs.target_attainment(spark, example), "store_name", "target_year", "percentage")
    assert [p for *_, p in pct] == [approx(5), approx(2), approx(3), approx(6)]
    bonus = rows(jobs.bonus_allocations_by_year(spark, example), "store_name", "year", "bonus")
    assert [b for *_, b in bonus] == [approx(1_250_000), approx(500_000), approx(750_000), approx(1_500_000)]
    total = jobs.bonus_total(spark, example).first().total_performance
    assert total == approx(8)
    one_year = rows(jobs.bonus_allocations(spark, example), "store_name", "bonus")
    assert [b for _, b in one_year] == [approx(1_250_000), approx(750_000)]


def test_corrected_attainment(spark, example):
    pct = rows(jobs.target_attainment_corrected(spark, example), "store_name", "target_year", "percentage")
    assert [p for *_, p in pct] == [approx(10), approx(40 / 3000 * 100), approx(3), approx(6)]
    bonus = rows(jobs.bonus_allocations_corrected(spark, example), "store_name", "year", "bonus")
    assert [round(b, 2) for *_, b in bonus] == [1538461.54, 363636.36, 461538.46, 1636363.64]


def test_margins_weekdays_locations_categories(spark, example):
    margin = rows(jobs.store_avg_margin(spark, example), "store_name", "year", "avg_margin")
    assert [m for *_, m in margin] == [approx(140 / 3), approx(50), approx(40), approx(40)]
    monday = rows(jobs.day_totals(spark, example).filter("day_name = 'Monday'"), "store_name", "year",
                  "daily_average")
    assert [m for *_, m in monday] == [4.0, 4.0, 3.0, 6.0]
    profit = rows(jobs.location_sales(spark, example), "store_name", "year", "total_profit")
    assert profit == [("Store Number 10", 2013, 90.5), ("Store Number 10", 2014, 40.0),
                      ("Store Number 21", 2013, 60.0), ("Store Number 21", 2014, 120.0),
                      ("Store Number 5", 2013, 10.0)]
    categories = rows(jobs.category_sales(spark, example), "store_name", "year", "product_category", "total_profit")
    assert categories == [("Store Number 10", 2013, "Accessories", 30.5), ("Store Number 10", 2013, "Apparel", 60.0),
                          ("Store Number 10", 2014, "Apparel", 40.0), ("Store Number 21", 2013, "Accessories", 60.0),
                          ("Store Number 21", 2014, "Accessories", 120.0)]


def test_sorted_reports_are_sorted(spark, example):
    totals = [r.total_profit for r in jobs.location_sales(spark, example).collect()]
    assert totals == sorted(totals, reverse=True)
    names = [r.product_name for r in jobs.yearly_sales(spark, example).collect()]
    assert names == sorted(names)


def test_reconcile_row_counts(spark, example):
    r = jobs.reconcile_row_counts(spark, example).first()
    assert (r.staged_lines, r.orphan_lines, r.fact_rows, r.extra_rows, r.distinct_line_ids) == (11, 1, 10, 0, 10)


def test_product_targets_outside_calendar_get_unknown_date(spark, example):
    keys = rows(jobs.build_fact_product_sales_target(spark, example), "dimtargetdateid")
    assert keys == [(-1,), (20130101,), (20130101,)]


def test_target_name_and_channel_resolution(spark, tmp_path):
    from worked_example import feeds_rows, write_feeds
    rows = feeds_rows()
    store_rows = list(rows["stage_store"])
    a = ("7 Ash St", "Springfield", 77777, "Ohio", "United States")
    store_rows.append((4, 1, 7, "Manager 7", a[0], a[1], a[3], a[4], a[2], "555-0107", *rows["stage_store"][0][10:]))
    rows["stage_store"] = store_rows
    rows["stage_target_data_channel"] = [
        (2013, "online", "Store Number 7", 100), (2013, "On line", "7", 200),
        (2013, "BOUTIQUE", "Store Number 10", 300), (2013, "Boutique", "Store Number 10", 300),
        (2013, "Boutique", "Ray Supply", 400), (2013, "Boutique", "Store Number 10", None),
    ]
    folder = write_feeds(spark, str(tmp_path / "targets"), rows)
    channels = {r.channel_name: r.channel_id for r in jobs.resolve_target_channels(spark, folder).collect()}
    assert channels == {"online": 2, "On line": -1, "BOUTIQUE": 1, "Boutique": 1}
    stores = {r.target_name: (r.label, r.matched_stores) for r in jobs.resolve_target_stores(spark, folder).collect()}
    assert stores["Store Number 7"] == ("Store Number 7", 0)
    assert stores["7"] == ("7", 1)
    assert stores["Store Number 10"] == ("10", 1)
    fact = jobs.build_fact_seller_sales_target(spark, folder)
    assert fact.count() == 5
    assert fact.filter("dimresellerid <> -1").count() == 1
    targets = jobs.yearly_seller_targets(spark, folder).collect()
    assert [(r.store_name, r.target_amount) for r in targets] == [("Store Number 10", 300.0)]
    summed = jobs.yearly_seller_targets_summed(spark, folder).first()
    assert (summed.target_amount, summed.target_rows) == (600.0, 2)
