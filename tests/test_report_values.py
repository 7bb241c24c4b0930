"""Reports and checks on the irregular data set, against values worked out by hand."""

from datetime import date

import pytest

from starmart.plans import jobs
from worked_example import AUDIT, irregular_rows, write_feeds

JAN, FEB, JULY = date(2013, 1, 7), date(2014, 2, 3), date(2014, 7, 4)
S10, S21, S5 = "Store Number 10", "Store Number 21", "Store Number 5"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("irregular")), irregular_rows())


EXPECTED = {
    "store_year_over_year": [(S10, 211, 280, 90.5, 140, 6900 / 211), (S21, 150, 610, 60, 240, 46000 / 150), (S5, 20, 0, 10, 0, -100)],
    "cumulative_store_sales": [
        (S10, JAN, 211, 211), (S10, FEB, 80, 80), (S10, JULY, 200, 280), (S21, JAN, 150, 150), (S21, FEB, 610, 610), (S5, JAN, 20, 20)],
    "category_share_by_store": [
        (S10, 2013, "Apparel", 120, 120 / 211), (S10, 2013, "Accessories", 91, 91 / 211), (S10, 2014, "Apparel", 280, 1),
        (S21, 2013, "Accessories", 150, 1), (S21, 2014, "Accessories", 650, 650 / 610), (S21, 2014, "Apparel", -40, -40 / 610),
        (S5, 2013, "Apparel", 20, 1)],
    "weekday_sales_all_stores": [
        (S10, 2013, "Monday", 8, 211, 1, 8), (S10, 2014, "Monday", 4, 80, 1, 4), (S10, 2014, "Friday", 10, 200, 1, 10),
        (S21, 2013, "Monday", 3, 150, 1, 3), (S21, 2014, "Monday", 11, 610, 1, 11), (S5, 2013, "Monday", 1, 20, 1, 1)],
    "day_sales": [
        ("Shirt", "Monday", 2013, S10, 6), ("Belt", "Monday", 2013, S10, 2), ("Belt", "Monday", 2013, S21, 3), ("Shirt", "Monday", 2014, S10, 4),
        ("Shirt", "Friday", 2014, S10, 10), ("Belt", "Monday", 2014, S21, 13), ("Shirt", "Monday", 2014, S21, -2)],
    "daily_quantities": [
        *[("Monday, January  07, 2013", *r) for r in ((4, "Shirt", S10), (2, "Shirt", S10), (2, "Belt", S10), (3, "Belt", S21))],
        *[("Monday, February  03, 2014", *r) for r in (
            (4, "Shirt", S10), (6, "Belt", S21), (-2, "Shirt", S21), (0, "Belt", S21), (1, "Belt", S21))],
        ("Friday, July  04, 2014", 5, "Shirt", S10)],
    "price_realization": [(100, 20, 9, 175 / 9, 610 / 33, 1), (200, 50, 5, 49.05, 890.5 / 18, 1)],
    "monthly_sales_by_channel": [
        ("2013-01", "Boutique", "Retail", 381, 12, 160.5, 5), ("2013-01", "On-line", "Digital", 20, 1, 10, 1),
        ("2013-01", "Outlet", "Retail", 150, 10, 50, 1), ("2014-02", "Boutique", "Retail", 730, 17, 300, 4),
        ("2014-02", "On-line", "Digital", -40, -2, -20, 2), ("2014-07", "Boutique", "Retail", 200, 10, 100, 2)],
    "channel_category_yearly_sales": [
        ("Retail", 2013, 531, 210.5, 531 / 551), ("Digital", 2013, 20, 10, 20 / 551),
        ("Retail", 2014, 930, 400, 930 / 890), ("Digital", 2014, -40, -20, -40 / 890)],
    "basket_size_by_channel": [
        ("Boutique", 2013, 4, 1.25, 2, 3), ("On-line", 2013, 1, 1, 1, 1), ("Outlet", 2013, 1, 1, 1, 10),
        ("Boutique", 2014, 4, 1.5, 2, 6.75), ("On-line", 2014, 1, 2, 2, -2)],
    "negative_profit_lines": [("On-line", 2014, 1, 1, -20)],
    "holiday_sales_comparison": [
        (2013, "Not-Holiday", "Not-Holiday", 1, 7, 551, 220.5, 551), (2014, "Not-Holiday", "Not-Holiday", 1, 6, 690, 280, 690),
        (2014, "Holiday", "Holiday", 1, 2, 200, 100, 200)],
    "reseller_yearly_sales": [("R1", "Ray Supply", 2013, 1, 10, 150, 50)],
    "reseller_location_sales": [("United States", "Ohio", 2013, 1, 150, 50)],
    "yearly_product_targets": [(2013, 20, "Belt"), (2013, 50, "Shirt")],
    "product_target_attainment": [(100, 2013, 50, 18, 36), (200, 2013, 20, 5, 25)],
    # Each target of number 21 counts for both stores that share it.
    "store_target_attainment": [
        (S10, 2013, 1000, 211, 21.1), (S10, 2014, 3000, 280, 28 / 3), (S21, 2013, 4000, 150, 3.75), (S21, 2014, 4000, 610, 15.25)],
    "reseller_target_attainment": [("R1", "Ray Supply", 2013, 600, 150, 25)],
    "orphan_sales_lines": [(11, 99, 100, 1, 20)],
    "late_arriving_sales": [(11, JULY, date(2014, 7, 20), 16)],
    "duplicate_customer_records": [("C2", 2, 2, 2)],
    "check_primary_keys": [("stage_customer", "C1", 2, 1), ("stage_customer", "C2", 2, 2), ("stage_sales_header", "5", 2, 1)],
    "calendar_day_attributes": [
        (20130107, JAN, "Monday, January  07, 2013", 2, 7, 7, "Monday", "Mon", "Weekday", "Not-Month-end"),
        (20140203, FEB, "Monday, February  03, 2014", 2, 3, 34, "Monday", "Mon", "Weekday", "Not-Month-end"),
        (20140704, JULY, "Friday, July  04, 2014", 6, 4, 185, "Friday", "Fri", "Weekday", "Not-Month-end")],
    "calendar_weeks": [
        (JAN, 20130107, JAN, 20130113, date(2013, 1, 13), 2), (FEB, 20140203, FEB, 20140209, date(2014, 2, 9), 6),
        (JULY, 20140630, date(2014, 6, 30), 20140706, date(2014, 7, 6), 27)],
    "calendar_periods": [
        (JAN, "January", "Jan", 1, "2013-01", 1, "2013-01", 2013), (FEB, "February", "Feb", 2, "2014-02", 1, "2014-01", 2014),
        (JULY, "July", "Jul", 7, "2014-07", 3, "2014-03", 2014)],
    "calendar_fiscal_periods": [
        (JAN, 1, 1, "2013-01", 1, "2014-01", 1, 2013), (FEB, 5, 2, "2014-02", 1, "2015-01", 1, 2014),
        (JULY, 26, 7, "2014-07", 3, "2015-03", 2, 2014)],
    "calendar_us_holidays": [(JAN, "Not-Holiday"), (FEB, "Not-Holiday"), (JULY, "Holiday")],
    "calendar_company_holidays": [(JAN, "Not-Holiday"), (FEB, "Not-Holiday"), (JULY, "Holiday")],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    found = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()))
    wanted = sorted(EXPECTED[name])
    assert len(found) == len(wanted)
    for row, expected in zip(found, wanted):
        assert row == tuple(pytest.approx(x, rel=1e-9) if isinstance(x, (int, float)) else x for x in expected)


def test_lines_and_headers(spark, folder):
    joined = jobs.header_detail_join(spark, folder)
    assert joined.count() == 15 and joined.filter("sales_detail_id = 6").count() == 2
    totals = {r.sales_header: tuple(r)[1:] for r in jobs.header_totals(spark, folder).collect()}
    assert len(totals) == 13
    assert (totals[1], totals[10], totals[99]) == ((2, 2, 6, 170.5, 0), (2, 2, -2, -40.0, 0), (1, 1, 1, 20.0, 0))
    parsed = {r.raw_date: (r.sale_date, r.date_ok) for r in jobs.parse_sale_dates(spark, folder).collect()}
    assert parsed["01/07/13"] == (JAN, True) and parsed["1/5/15"] == (date(2015, 1, 5), True)


def test_margins_of_lines(spark, folder):
    margins = [(r.salesdetailid, r.margin_percent) for r in jobs.sales_with_margin(spark, folder).collect()]
    shirts, belts = (1, 3, 5, 10, 12, 14, 14), (2, 4, 6, 6, 13, 15)
    assert sorted(margins) == sorted([(i, 50.0) for i in shirts] + [(i, 40.0) for i in belts])


def test_contract_and_reference_checks(spark, folder):
    broken = {tuple(r) for r in jobs.check_column_contracts(spark, folder).collect() if r.null_count or r.too_long}
    assert broken == {("stage_customer", "gender", 1, 0), ("stage_reseller", "phone_number", 0, 1)}
    links = {r.link.split(" ")[0]: tuple(r)[1:] for r in jobs.check_foreign_keys(spark, folder).collect()}
    assert {k: v for k, v in links.items() if v[1]} == {"stage_sales_detail.sales_header": (15, 1, 1), "stage_sales_header.channel_id": (13, 1, 1)}


def test_members(spark, folder):
    product = jobs.build_dim_product(spark, folder).filter("productid = 100").first()
    assert tuple(product)[1:] == (100, 11, 1, "Shirt", "Shirts", "Apparel", 20.0, 15.0, 10.0, 10.0, 5.0, 50.0)
    channels = {tuple(r)[1:] for r in jobs.build_dim_channel(spark, folder).collect()}
    assert channels == {(1, 1, "Boutique", "Retail"), (2, 2, "On-line", "Digital"), (3, 1, "Outlet", "Retail"), (-1, -1, "Unknown", "Unknown")}
    assert {r.resellername for r in jobs.build_dim_reseller(spark, folder).collect()} == {"Ray Supply", "Unknown"}


def test_latest_version_of_each_line(spark, tmp_path):
    first, fixed = (1, 7, 100, 1, 10.0, *AUDIT), (1, 7, 100, 1, 12.0, *AUDIT[:2], "2013-02-01 00:00:00", "clerk")
    lines = [first, first, fixed, (None, 8, 100, 1, 5.0, *AUDIT), (2, 8, 100, 3, None, *AUDIT)]
    clean = jobs.dedupe_sales_lines(spark, write_feeds(spark, str(tmp_path / "lines"), {"stage_sales_detail": lines}))
    assert sorted(map(tuple, clean.collect())) == [
        (1, 7, 100, 1, 12.0, "2013-02-01 00:00:00", 2), (2, 8, 100, 3, None, None, 1)]
