SELECT date, fiscal_week_num, fiscal_month_num, fiscal_yearmonth, fiscal_quarter, fiscal_yearquarter,
       fiscal_halfyear, fiscal_year
FROM sale_day_calendar
