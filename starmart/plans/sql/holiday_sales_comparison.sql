SELECT f.year, d.us_holiday_ind, d.company_holiday_ind, count(DISTINCT f.dimsaledateid) AS days, count(*) AS lines,
       CAST(sum(f.salesamount) AS BIGINT) AS total_amount,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
       CAST(sum(f.salesamount) AS DOUBLE) / count(DISTINCT f.dimsaledateid) AS amount_per_day
FROM dated_sales f JOIN dim_date d ON f.dimsaledateid = d.date_pkey
GROUP BY 1, 2, 3
