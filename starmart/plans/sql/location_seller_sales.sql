SELECT CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
       s.storename AS store_name, r.resellername AS reseller_name, l.city, l.state_province, f.year
FROM dated_sales f
JOIN dim_store s ON f.dimstoreid = s.dimstoreid
JOIN dim_reseller r ON f.dimresellerid = r.dimresellerid
JOIN dim_location l ON f.dimlocationid = l.dimlocationid
WHERE f.dimstoreid <> -1 OR f.dimresellerid <> -1
GROUP BY s.storename, r.resellername, l.city, l.state_province, f.year
ORDER BY total_profit DESC NULLS LAST
