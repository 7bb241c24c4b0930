-- The calendar: one row per day of 2013-2014 with day, holiday, week, period and fiscal attributes.
WITH days AS (
    SELECT CAST(d AS DATE) AS date, year(CAST(d AS DATE)) AS y
    FROM range(DATE '2013-01-01', DATE '2015-01-01', INTERVAL 1 DAY) t(d)
), anchors AS (
    SELECT date, y,
           make_date(y, 5, 24) + CAST(((1 - dayofweek(make_date(y, 5, 24)) + 6) % 7) + 1 AS INTEGER) AS last_may_monday,
           make_date(y, 8, 31) + CAST(((1 - dayofweek(make_date(y, 8, 31)) + 6) % 7) + 1 AS INTEGER) AS first_sep_monday,
           make_date(y, 3, 31) + CAST(((1 - dayofweek(make_date(y, 3, 31)) + 6) % 7) + 1 AS INTEGER) AS first_apr_monday,
           make_date(y, 11, 20) + CAST(((4 - dayofweek(make_date(y, 11, 20)) + 6) % 7) + 1 AS INTEGER) AS thanksgiving,
           CAST(date_trunc('week', date) AS DATE) AS monday
    FROM days
)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_pkey,
       date,
       strftime(date, '%A, %B  %d, %Y') AS full_date_desc,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_num_in_week,
       CAST(day(date) AS INTEGER) AS day_num_in_month,
       CAST(dayofyear(date) AS INTEGER) AS day_num_in_year,
       dayname(date) AS day_name,
       left(dayname(date), 3) AS day_abbrev,
       'Weekday' AS weekday_ind,
       CASE WHEN (month(date) = 1 AND day(date) = 1) OR (month(date) = 7 AND day(date) = 4)
                 OR (month(date) = 12 AND day(date) IN (25, 26))
                 OR date IN (last_may_monday, first_sep_monday, thanksgiving, thanksgiving + 1)
            THEN 'Holiday' ELSE 'Not-Holiday' END AS us_holiday_ind,
       CASE WHEN (month(date) = 1 AND day(date) = 1) OR (month(date) = 2 AND day(date) = 19)
                 OR (month(date) = 5 AND day(date) = 28) OR (month(date) = 7 AND day(date) = 4)
                 OR (month(date) = 12 AND day(date) = 25)
                 OR date IN (first_apr_monday, first_apr_monday - 3, first_sep_monday, thanksgiving + 1)
            THEN 'Holiday' ELSE 'Not-Holiday' END AS company_holiday_ind,
       CASE WHEN date = last_day(date) THEN 'Month-end' ELSE 'Not-Month-end' END AS month_end_ind,
       CAST(strftime(monday, '%Y%m%d') AS INTEGER) AS week_begin_date_nkey,
       monday AS week_begin_date,
       CAST(strftime(monday + 6, '%Y%m%d') AS INTEGER) AS week_end_date_nkey,
       monday + 6 AS week_end_date,
       CAST(weekofyear(date) AS INTEGER) AS week_num_in_year,
       monthname(date) AS month_name,
       left(monthname(date), 3) AS month_abbrev,
       CAST(month(date) AS INTEGER) AS month_num_in_year,
       strftime(date, '%Y-%m') AS yearmonth,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(y AS VARCHAR) || '-0' || CAST(quarter(date) AS VARCHAR) AS yearquarter,
       CAST(y AS INTEGER) AS year,
       CAST((monday - CAST(date_trunc('week', make_date(y, 1, 1)) AS DATE)) // 7 AS INTEGER) AS fiscal_week_num,
       CAST(month(date) AS INTEGER) AS fiscal_month_num,
       strftime(date, '%Y-%m') AS fiscal_yearmonth,
       CAST(quarter(date) AS INTEGER) AS fiscal_quarter,
       CAST(y + 1 AS VARCHAR) || '-0' || CAST(quarter(date) AS VARCHAR) AS fiscal_yearquarter,
       CASE WHEN quarter(date) <= 2 THEN 1 ELSE 2 END AS fiscal_halfyear,
       CAST(y AS INTEGER) AS fiscal_year,
       CAST(date AS TIMESTAMP) AS sql_timestamp,
       'Y' AS current_row_ind,
       DATE '2015-01-01' AS effective_date,
       DATE '9999-12-31' AS expiration_date
FROM anchors
