"""Date expressions: sale date parsing and the calendar's attributes.

Every function returns a Column built from Spark's own date functions, so
the calendar can be generated as a small table or computed directly on a
large one without leaving whole-stage code generation.

Conventions (those of the warehouse's calendar):

* weeks run Monday to Sunday and ``week_num_in_year`` is the ISO-8601 week;
* ``day_num_in_week`` counts Sunday as 1 and Saturday as 7;
* day and month names are English;
* the date key is the integer ``yyyymmdd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a sale date: month/day/two-digit year, month and day with one or
# two digits. \z, unlike $, also refuses a trailing line break.
SALE_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"

# Two-digit years from this value up belong to the 1900s, lower ones to the 2000s.
CENTURY_PIVOT = 70


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(text: Column | str) -> Column:
    """Parse ``M/D/YY`` text into a date, or null.

    Month and day may have one or two digits (leading zeros allowed); the year
    has exactly two, 70-99 meaning 1970-1999 and 00-69 meaning 2000-2069.
    Any other shape (ISO text, surrounding spaces, empty text), an impossible
    date such as 2/30/14 and null all give null; nothing raises.

    The two-digit year is widened in the text before one strict parse, which
    keeps the expression small enough to compile fast and evaluate once.
    """
    text = _col(text)
    last_century = F.regexp_replace(text, r"/([7-9][0-9])$", "/19$1")
    full_year = F.regexp_replace(last_century, r"/([0-6][0-9])$", "/20$1")
    return F.when(text.rlike(SALE_DATE_PATTERN), F.try_to_date(full_year, "M/d/yyyy"))


def date_key(d: Column | str) -> Column:
    """The ``yyyymmdd`` integer key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """The date of a ``yyyymmdd`` key; null for -1 and other non-dates."""
    key = _col(key)
    return F.when(key > 0, F.to_date(key.cast("string"), "yyyyMMdd"))


def key_year(key: Column | str) -> Column:
    """Year of a ``yyyymmdd`` key; null for the -1 (unknown date) key."""
    key = _col(key)
    return F.when(key > 0, (key / 10000).cast("int"))


def in_range_key(d: Column | str, start: str, end: str) -> Column:
    """The date key when ``start <= d <= end``, else -1 (also for a null date)."""
    d = _col(d)
    inside = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.when(inside, date_key(d)).otherwise(F.lit(-1)).cast("int")


# ---------------------------------------------------------------- day level


def full_date_desc(d: Column | str, corrected: bool = False) -> Column:
    """'Tuesday, January  01, 2013': two spaces after the month, or one when corrected."""
    gap = " " if corrected else "  "
    return F.date_format(_col(d), f"EEEE, MMMM{gap}dd, yyyy")


def day_name(d: Column | str) -> Column:
    return F.date_format(_col(d), "EEEE")


def weekday_ind(d: Column | str, corrected: bool = False) -> Column:
    """'Weekday' or 'Not-Weekday'.

    The warehouse's calendar tests for a day that is Sunday and Saturday at
    once, so every day is a 'Weekday'; ``corrected`` flags Saturdays and
    Sundays.
    """
    if not corrected:
        return F.lit("Weekday")
    return F.when(F.dayofweek(_col(d)).isin(1, 7), "Not-Weekday").otherwise("Weekday")


def month_end_ind(d: Column | str) -> Column:
    d = _col(d)
    return F.when(d == F.last_day(d), "Month-end").otherwise("Not-Month-end")


# ----------------------------------------------------------------- holidays


def _on(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def _first_weekday_after(d: Column, month: int, day: int, weekday: str) -> Column:
    """First ``weekday`` strictly after ``month``/``day`` of ``d``'s year."""
    return F.next_day(F.make_date(F.year(d), F.lit(month), F.lit(day)), weekday)


def thanksgiving(d: Column | str, corrected: bool = False) -> Column:
    """Thanksgiving of ``d``'s year.

    The warehouse takes the first Thursday after 20 November, which is a week
    early when 1 November is a Friday (21 November 2013); ``corrected`` takes
    the fourth Thursday, the first after 21 November.
    """
    return _first_weekday_after(_col(d), 11, 21 if corrected else 20, "Thu")


def us_holiday(d: Column | str, corrected: bool = False) -> Column:
    """True on the US holidays the warehouse recognises.

    1 January, 4 July, 25 and 26 December, the last Monday of May, the first
    Monday of September, Thanksgiving and the day after it. No weekend
    shifting.
    """
    d = _col(d)
    turkey = thanksgiving(d, corrected)
    return (
        _on(d, 1, 1)
        | _on(d, 7, 4)
        | _on(d, 12, 25)
        | _on(d, 12, 26)
        | (d == _first_weekday_after(d, 5, 24, "Mon"))
        | (d == _first_weekday_after(d, 8, 31, "Mon"))
        | (d == turkey)
        | (d == F.date_add(turkey, 1))
    )


def company_holiday(d: Column | str, corrected: bool = False) -> Column:
    """True on the company's holidays.

    1 January, 19 February, 28 May, 4 July, 25 December, the first Monday of
    April and the Friday three days before it (which can fall in March), the
    first Monday of September and the day after Thanksgiving.
    """
    d = _col(d)
    april_monday = _first_weekday_after(d, 3, 31, "Mon")
    return (
        _on(d, 1, 1)
        | _on(d, 2, 19)
        | _on(d, 5, 28)
        | _on(d, 7, 4)
        | _on(d, 12, 25)
        | (d == april_monday)
        | (d == F.date_sub(april_monday, 3))
        | (d == _first_weekday_after(d, 8, 31, "Mon"))
        | (d == F.date_add(thanksgiving(d, corrected), 1))
    )


def holiday_ind(flag: Column) -> Column:
    return F.when(flag, "Holiday").otherwise("Not-Holiday")


# -------------------------------------------------------------------- weeks


def week_begin(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def week_end(d: Column | str) -> Column:
    """The Sunday on or after the date."""
    return F.date_add(week_begin(d), 6)


# ------------------------------------------------------------------- fiscal


def fiscal_year_start(d: Column | str, start_month: int = 1) -> Column:
    """First day of the fiscal year holding ``d``; the year starts on day 1 of ``start_month``."""
    d = _col(d)
    shifted = F.add_months(d, -(start_month - 1))
    return F.add_months(F.make_date(F.year(shifted), F.lit(1), F.lit(1)), start_month - 1)


def fiscal_year(d: Column | str, start_month: int = 1) -> Column:
    """Fiscal year, named for the calendar year in which it starts."""
    return F.year(fiscal_year_start(d, start_month))


def fiscal_month(d: Column | str, start_month: int = 1) -> Column:
    return ((F.month(_col(d)) - start_month + 12) % 12 + 1).cast("int")


def fiscal_quarter(d: Column | str, start_month: int = 1) -> Column:
    return ((fiscal_month(d, start_month) - 1) / 3 + 1).cast("int")


def fiscal_week(d: Column | str, start_month: int = 1) -> Column:
    """Monday week starts crossed from the fiscal year's first day to the date.

    Days before the first Monday are week 0.
    """
    d = _col(d)
    return (F.datediff(week_begin(d), week_begin(fiscal_year_start(d, start_month))) / 7).cast("int")


def fiscal_yearquarter(d: Column | str, start_month: int = 1, corrected: bool = False) -> Column:
    """'YYYY-0Q'. The warehouse writes the following year ('2014-01' for
    January 2013); ``corrected`` writes the fiscal year itself."""
    year = fiscal_year(d, start_month)
    if not corrected:
        year = year + 1
    return F.concat(year.cast("string"), F.lit("-0"), fiscal_quarter(d, start_month).cast("string"))
