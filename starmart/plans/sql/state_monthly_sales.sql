SELECT l.country, l.state_province, strftime(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d'), '%Y-%m') AS yearmonth,
       CAST(sum(f.salesamount) AS BIGINT) AS total_amount,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
       count(DISTINCT f.salesheaderid) AS headers
FROM dated_sales f JOIN dim_location l ON f.dimlocationid = l.dimlocationid
GROUP BY 1, 2, 3
