SELECT date, week_begin_date_nkey, week_begin_date, week_end_date_nkey, week_end_date, week_num_in_year
FROM sale_day_calendar
