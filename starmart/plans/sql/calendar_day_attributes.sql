SELECT date_pkey, date, full_date_desc, day_num_in_week, day_num_in_month, day_num_in_year, day_name, day_abbrev,
       weekday_ind, month_end_ind
FROM sale_day_calendar
