SELECT l.country, l.state_province, f.year, count(DISTINCT f.dimresellerid) AS resellers,
       CAST(sum(f.salesamount) AS BIGINT) AS total_amount,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit
FROM dated_sales f
JOIN dim_reseller r ON f.dimresellerid = r.dimresellerid
JOIN dim_location l ON r.dimlocationid = l.dimlocationid
WHERE f.dimresellerid <> -1 AND r.dimresellerid <> -1
GROUP BY 1, 2, 3
