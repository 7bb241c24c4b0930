SELECT sales_header, raw_date, sale_date, sale_date IS NOT NULL AS date_ok FROM sale_dates
