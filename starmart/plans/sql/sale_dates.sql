-- Each header row's raw date text read as M/D/YY (70-99 -> 1900s), or null.
SELECT sales_header, date AS raw_date, created_date,
       CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
           try_cast(printf('%04d-%02d-%02d',
                           CASE WHEN try_cast(split_part(date, '/', 3) AS INTEGER) >= 70
                                THEN 1900 + try_cast(split_part(date, '/', 3) AS INTEGER)
                                ELSE 2000 + try_cast(split_part(date, '/', 3) AS INTEGER) END,
                           try_cast(split_part(date, '/', 1) AS INTEGER),
                           try_cast(split_part(date, '/', 2) AS INTEGER)) AS DATE)
       END AS sale_date
FROM stage_sales_header
