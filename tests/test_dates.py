import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_sale_date
from starmart.plans.calendar import CalendarSpec, build_dim_date

PARSE_CASES = [
    ("1/7/13", dt.date(2013, 1, 7)),
    ("01/07/13", dt.date(2013, 1, 7)),
    ("12/31/69", dt.date(2069, 12, 31)),
    ("1/1/70", dt.date(1970, 1, 1)),
    ("2/29/12", dt.date(2012, 2, 29)),
    ("2013-01-07", None),
    (" 1/7/13", None),
    ("1/7/13 ", None),
    ("1/7/13\n", None),
    ("2/30/14", None),
    ("13/45/13", None),
    ("0/0/00", None),
    ("1/7/2013", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_parse_sale_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
    got = [r.d for r in df.select(parse_sale_date("t").alias("d")).collect()]
    assert got == [d for _, d in PARSE_CASES]


@pytest.fixture(scope="module")
def calendar(spark):
    rows = build_dim_date(spark).collect()
    return {r.date: r for r in rows}


def test_calendar_shape(spark, calendar):
    assert len(calendar) == 730
    assert len(build_dim_date(spark).columns) == 35
    assert min(calendar) == dt.date(2013, 1, 1) and max(calendar) == dt.date(2014, 12, 31)


# date, day number, week begins, ISO week, fiscal week, US holiday, company holiday
EDGE_DAYS = [
    ("2013-01-01", 3, "2012-12-31", 1, 0, "Holiday", "Holiday"),
    ("2013-01-06", 1, "2012-12-31", 1, 0, "Not-Holiday", "Not-Holiday"),
    ("2013-01-07", 2, "2013-01-07", 2, 1, "Not-Holiday", "Not-Holiday"),
    ("2013-03-29", 6, "2013-03-25", 13, 12, "Not-Holiday", "Holiday"),
    ("2013-11-21", 5, "2013-11-18", 47, 46, "Holiday", "Not-Holiday"),
    ("2013-11-22", 6, "2013-11-18", 47, 46, "Holiday", "Holiday"),
    ("2013-11-28", 5, "2013-11-25", 48, 47, "Not-Holiday", "Not-Holiday"),
    ("2013-12-30", 2, "2013-12-30", 1, 52, "Not-Holiday", "Not-Holiday"),
    ("2014-12-31", 4, "2014-12-29", 1, 52, "Not-Holiday", "Not-Holiday"),
]


@pytest.mark.parametrize("day,num,begin,week,fweek,us,company", EDGE_DAYS)
def test_calendar_edge_days(calendar, day, num, begin, week, fweek, us, company):
    r = calendar[dt.date.fromisoformat(day)]
    assert r.day_num_in_week == num
    assert r.week_begin_date == dt.date.fromisoformat(begin)
    assert r.week_end_date == dt.date.fromisoformat(begin) + dt.timedelta(days=6)
    assert r.week_num_in_year == week
    assert r.fiscal_week_num == fweek
    assert r.us_holiday_ind == us
    assert r.company_holiday_ind == company
    assert r.weekday_ind == "Weekday"


def test_calendar_text_and_periods(calendar):
    r = calendar[dt.date(2013, 1, 1)]
    assert r.full_date_desc == "Tuesday, January  01, 2013"
    assert (r.date_pkey, r.day_name, r.day_abbrev) == (20130101, "Tuesday", "Tue")
    assert (r.yearmonth, r.yearquarter, r.fiscal_yearquarter) == ("2013-01", "2013-01", "2014-01")
    assert calendar[dt.date(2014, 12, 31)].month_end_ind == "Month-end"
    assert calendar[dt.date(2013, 10, 1)].yearquarter == "2013-04"
    assert calendar[dt.date(2013, 7, 1)].fiscal_halfyear == 2


def test_corrected_calendar(spark):
    spec = CalendarSpec(corrected=True)
    rows = {r.date: r for r in build_dim_date(spark, spec).filter(F.month("date").isin(1, 11)).collect()}
    assert rows[dt.date(2013, 1, 6)].weekday_ind == "Not-Weekday"
    assert rows[dt.date(2013, 1, 7)].weekday_ind == "Weekday"
    assert rows[dt.date(2013, 11, 21)].us_holiday_ind == "Not-Holiday"
    assert rows[dt.date(2013, 11, 28)].us_holiday_ind == "Holiday"
    assert rows[dt.date(2013, 11, 29)].company_holiday_ind == "Holiday"
    assert rows[dt.date(2014, 11, 27)].us_holiday_ind == "Holiday"
    assert rows[dt.date(2013, 1, 1)].fiscal_yearquarter == "2013-01"
    assert rows[dt.date(2013, 1, 1)].full_date_desc == "Tuesday, January 01, 2013"
