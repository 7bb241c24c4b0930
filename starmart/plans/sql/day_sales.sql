SELECT p.productname AS product_name, dayname(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d')) AS day_name,
       f.year, s.storename AS store_name, CAST(sum(f.salesquantity) AS BIGINT) AS daily_sales
FROM dated_sales f
JOIN dim_store s ON f.dimstoreid = s.dimstoreid
JOIN dim_product p ON f.dimproductid = p.dimproductid
WHERE s.storename IN ('Store Number 10', 'Store Number 21')
GROUP BY 1, 2, 3, 4
ORDER BY daily_sales DESC
