"""The generated day calendar (``dim_date``) and its attribute groups.

The calendar never changes once built: one row per day between two dates,
generated with ``spark.range`` and one projection, so it costs nothing to
rebuild and has a size bound known in advance (the number of days).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import dates as D
from starmart.operators.keys import add_unknown_member


@dataclass(frozen=True)
class CalendarSpec:
    """Range and options of the calendar.

    ``corrected`` fixes the warehouse's calendar quirks: the weekend flag,
    the early Thanksgiving, the fiscal year-quarter and the long date's double
    space; the corrected calendar also carries an Unknown day keyed -1. ``load_date`` is stamped as ``effective_date`` so rebuilds repeat.
    """

    start: str = "2013-01-01"
    end: str = "2014-12-31"
    fiscal_start_month: int = 1
    load_date: str = "2015-01-01"
    corrected: bool = False

    @property
    def days(self) -> int:
        return (dt.date.fromisoformat(self.end) - dt.date.fromisoformat(self.start)).days + 1

    def first_day_of_years(self) -> list[int]:
        """Years whose 1 January lies inside the calendar."""
        first, last = dt.date.fromisoformat(self.start), dt.date.fromisoformat(self.end)
        return [y for y in range(first.year, last.year + 1) if first <= dt.date(y, 1, 1) <= last]


DEFAULT_CALENDAR = CalendarSpec()

DIM_DATE_COLUMNS = [
    "date_pkey", "date", "full_date_desc", "day_num_in_week", "day_num_in_month", "day_num_in_year",
    "day_name", "day_abbrev", "weekday_ind", "us_holiday_ind", "company_holiday_ind", "month_end_ind",
    "week_begin_date_nkey", "week_begin_date", "week_end_date_nkey", "week_end_date", "week_num_in_year",
    "month_name", "month_abbrev", "month_num_in_year", "yearmonth", "quarter", "yearquarter", "year",
    "fiscal_week_num", "fiscal_month_num", "fiscal_yearmonth", "fiscal_quarter", "fiscal_yearquarter",
    "fiscal_halfyear", "fiscal_year", "sql_timestamp", "current_row_ind", "effective_date",
    "expiration_date",
]


def day_attributes(d: Column, corrected: bool = False) -> dict[str, Column]:
    return {
        "date_pkey": D.date_key(d),
        "full_date_desc": D.full_date_desc(d, corrected),
        "day_num_in_week": F.dayofweek(d),
        "day_num_in_month": F.dayofmonth(d),
        "day_num_in_year": F.dayofyear(d),
        "day_name": D.day_name(d),
        "day_abbrev": F.date_format(d, "EEE"),
        "weekday_ind": D.weekday_ind(d, corrected),
        "month_end_ind": D.month_end_ind(d),
    }


def holiday_attributes(d: Column, corrected: bool = False) -> dict[str, Column]:
    return {
        "us_holiday_ind": D.holiday_ind(D.us_holiday(d, corrected)),
        "company_holiday_ind": D.holiday_ind(D.company_holiday(d, corrected)),
    }


def week_attributes(d: Column) -> dict[str, Column]:
    return {
        "week_begin_date_nkey": D.date_key(D.week_begin(d)),
        "week_begin_date": D.week_begin(d),
        "week_end_date_nkey": D.date_key(D.week_end(d)),
        "week_end_date": D.week_end(d),
        "week_num_in_year": F.weekofyear(d),
    }


def period_attributes(d: Column) -> dict[str, Column]:
    return {
        "month_name": F.date_format(d, "MMMM"),
        "month_abbrev": F.date_format(d, "MMM"),
        "month_num_in_year": F.month(d),
        "yearmonth": F.date_format(d, "yyyy-MM"),
        "quarter": F.quarter(d),
        "yearquarter": F.concat(F.year(d).cast("string"), F.lit("-0"), F.quarter(d).cast("string")),
        "year": F.year(d),
    }


def fiscal_attributes(d: Column, start_month: int = 1, corrected: bool = False) -> dict[str, Column]:
    fyear = D.fiscal_year(d, start_month)
    fmonth = D.fiscal_month(d, start_month)
    fquarter = D.fiscal_quarter(d, start_month)
    return {
        "fiscal_week_num": D.fiscal_week(d, start_month),
        "fiscal_month_num": fmonth,
        "fiscal_yearmonth": F.format_string("%04d-%02d", fyear, fmonth),
        "fiscal_quarter": fquarter,
        "fiscal_yearquarter": D.fiscal_yearquarter(d, start_month, corrected),
        "fiscal_halfyear": F.when(fquarter <= 2, 1).otherwise(2),
        "fiscal_year": fyear,
    }


def audit_attributes(d: Column, load_date: str) -> dict[str, Column]:
    return {
        "sql_timestamp": d.cast("timestamp_ntz"),
        "current_row_ind": F.lit("Y"),
        "effective_date": F.lit(load_date).cast("date"),
        "expiration_date": F.lit("9999-12-31").cast("date"),
    }


def calendar_days(spark: SparkSession, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day of the calendar, column ``date``."""
    return spark.range(spec.days).select(
        F.date_add(F.lit(spec.start).cast("date"), F.col("id").cast("int")).alias("date")
    )


def with_calendar_attributes(df: DataFrame, date_col: str = "date",
                             spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """Adds all calendar attributes of ``date_col`` to any DataFrame."""
    d = F.col(date_col)
    attrs: dict[str, Column] = {}
    attrs.update(day_attributes(d, spec.corrected))
    attrs.update(holiday_attributes(d, spec.corrected))
    attrs.update(week_attributes(d))
    attrs.update(period_attributes(d))
    attrs.update(fiscal_attributes(d, spec.fiscal_start_month, spec.corrected))
    attrs.update(audit_attributes(d, spec.load_date))
    return df.withColumns({k: v.alias(k) for k, v in attrs.items()})


def build_dim_date(spark: SparkSession, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """The 35-column calendar, one row per day from ``spec.start`` to ``spec.end``."""
    days = calendar_days(spark, spec)
    typed = with_calendar_attributes(days, "date", spec)
    ints = ["date_pkey", "day_num_in_week", "day_num_in_month", "day_num_in_year", "week_begin_date_nkey",
            "week_end_date_nkey", "week_num_in_year", "month_num_in_year", "quarter", "year",
            "fiscal_week_num", "fiscal_month_num", "fiscal_quarter", "fiscal_halfyear", "fiscal_year"]
    days = typed.select(*[F.col(c).cast("int").alias(c) if c in ints else F.col(c) for c in DIM_DATE_COLUMNS])
    if spec.corrected:
        # Corrected calendars carry an Unknown day keyed -1, so facts dated
        # outside the range still find a calendar member.
        return add_unknown_member(days)
    return days


# ------------------------------------------------------- calendar of sale days


def sale_days(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """Distinct parsed sale dates of the header feed that fall inside the calendar.

    The distinct runs map-side first, so each task ships at most one row per
    calendar day however many headers it reads.
    """
    parsed = header.select(D.parse_sale_date("date").alias("sale_date"))
    inside = F.col("sale_date").between(F.lit(spec.start).cast("date"), F.lit(spec.end).cast("date"))
    return parsed.filter(inside).select(F.col("sale_date").alias("date")).distinct()


def calendar_of_sale_days(header: DataFrame, columns: list[str],
                          spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """Calendar rows (``date`` and ``columns``) of the days that hold at least one sale."""
    cal = build_dim_date(header.sparkSession, spec).select("date", *columns)
    return cal.join(sale_days(header, spec), "date", "left_semi")


DAY_COLUMNS = ["date_pkey", "date", "full_date_desc", "day_num_in_week", "day_num_in_month", "day_num_in_year",
               "day_name", "day_abbrev", "weekday_ind", "month_end_ind"]
WEEK_COLUMNS = ["week_begin_date_nkey", "week_begin_date", "week_end_date_nkey", "week_end_date",
                "week_num_in_year"]
PERIOD_COLUMNS = ["month_name", "month_abbrev", "month_num_in_year", "yearmonth", "quarter", "yearquarter",
                  "year"]
FISCAL_COLUMNS = ["fiscal_week_num", "fiscal_month_num", "fiscal_yearmonth", "fiscal_quarter",
                  "fiscal_yearquarter", "fiscal_halfyear", "fiscal_year"]
CORRECTED_COLUMNS = ["weekday_ind", "us_holiday_ind", "company_holiday_ind", "fiscal_yearquarter",
                     "full_date_desc"]


def calendar_day_attributes(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    days = calendar_of_sale_days(header, [c for c in DAY_COLUMNS if c != "date"], spec)
    return days.select(*DAY_COLUMNS)


def calendar_weeks(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    return calendar_of_sale_days(header, WEEK_COLUMNS, spec)


def calendar_periods(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    return calendar_of_sale_days(header, PERIOD_COLUMNS, spec)


def calendar_fiscal_periods(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    return calendar_of_sale_days(header, FISCAL_COLUMNS, spec)


def calendar_us_holidays(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    return calendar_of_sale_days(header, ["us_holiday_ind"], spec)


def calendar_company_holidays(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    return calendar_of_sale_days(header, ["company_holiday_ind"], spec)


def calendar_corrected(header: DataFrame, spec: CalendarSpec = DEFAULT_CALENDAR) -> DataFrame:
    """The attributes the corrected calendar changes, for the days with sales."""
    fixed = CalendarSpec(spec.start, spec.end, spec.fiscal_start_month, spec.load_date, corrected=True)
    return calendar_of_sale_days(header, CORRECTED_COLUMNS, fixed)
