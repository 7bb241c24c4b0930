-- Corrected calendar attributes: weekend flag, fourth-Thursday Thanksgiving, fiscal year-quarter, one space.
WITH days AS (
    SELECT date, year, quarter,
           make_date(year, 11, 21) + CAST(((4 - dayofweek(make_date(year, 11, 21)) + 6) % 7) + 1 AS INTEGER) AS thanksgiving,
           make_date(year, 5, 24) + CAST(((1 - dayofweek(make_date(year, 5, 24)) + 6) % 7) + 1 AS INTEGER) AS last_may_monday,
           make_date(year, 8, 31) + CAST(((1 - dayofweek(make_date(year, 8, 31)) + 6) % 7) + 1 AS INTEGER) AS first_sep_monday,
           make_date(year, 3, 31) + CAST(((1 - dayofweek(make_date(year, 3, 31)) + 6) % 7) + 1 AS INTEGER) AS first_apr_monday
    FROM sale_day_calendar
)
SELECT date,
       CASE WHEN dayofweek(date) IN (0, 6) THEN 'Not-Weekday' ELSE 'Weekday' END AS weekday_ind,
       CASE WHEN (month(date) = 1 AND day(date) = 1) OR (month(date) = 7 AND day(date) = 4)
                 OR (month(date) = 12 AND day(date) IN (25, 26))
                 OR date IN (last_may_monday, first_sep_monday, thanksgiving, thanksgiving + 1)
            THEN 'Holiday' ELSE 'Not-Holiday' END AS us_holiday_ind,
       CASE WHEN (month(date) = 1 AND day(date) = 1) OR (month(date) = 2 AND day(date) = 19)
                 OR (month(date) = 5 AND day(date) = 28) OR (month(date) = 7 AND day(date) = 4)
                 OR (month(date) = 12 AND day(date) = 25)
                 OR date IN (first_apr_monday, first_apr_monday - 3, first_sep_monday, thanksgiving + 1)
            THEN 'Holiday' ELSE 'Not-Holiday' END AS company_holiday_ind,
       CAST(year AS VARCHAR) || '-0' || CAST(quarter AS VARCHAR) AS fiscal_yearquarter,
       strftime(date, '%A, %B %d, %Y') AS full_date_desc
FROM days
