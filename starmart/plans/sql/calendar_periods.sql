SELECT date, month_name, month_abbrev, month_num_in_year, yearmonth, quarter, yearquarter, year FROM sale_day_calendar
