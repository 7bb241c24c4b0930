SELECT date, us_holiday_ind FROM sale_day_calendar
