WITH d AS (
    SELECT sales_header, sale_date, TRY_CAST(left(created_date, 10) AS DATE) AS created_day FROM sale_dates
)
SELECT sales_header, sale_date, created_day, CAST(created_day - sale_date AS INTEGER) AS lag_days
FROM d WHERE sale_date IS NOT NULL AND created_day - sale_date > 7
