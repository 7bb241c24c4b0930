SELECT date, company_holiday_ind FROM sale_day_calendar
