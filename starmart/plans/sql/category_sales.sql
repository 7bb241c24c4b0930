SELECT p.productcategory AS product_category,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
       f.year, s.storename AS store_name
FROM dated_sales f
JOIN dim_store s ON f.dimstoreid = s.dimstoreid
JOIN dim_product p ON f.dimproductid = p.dimproductid
WHERE s.storename IN ('Store Number 10', 'Store Number 21')
GROUP BY p.productcategory, f.year, s.storename
ORDER BY total_profit DESC NULLS LAST
