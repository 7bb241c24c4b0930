SELECT d.fiscal_year, d.fiscal_week_num, CAST(sum(f.salesamount) AS BIGINT) AS total_amount,
       CAST(sum(f.salesquantity) AS BIGINT) AS total_quantity, count(*) AS lines,
       count(DISTINCT f.salesheaderid) AS headers
FROM dated_sales f JOIN dim_date d ON f.dimsaledateid = d.date_pkey
GROUP BY 1, 2
