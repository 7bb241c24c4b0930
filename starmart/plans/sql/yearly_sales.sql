SELECT f.year, CAST(sum(f.salesquantity) AS BIGINT) AS yearly_quantity, p.productname AS product_name,
       s.storename AS store_name
FROM dated_sales f
JOIN dim_store s ON f.dimstoreid = s.dimstoreid
JOIN dim_product p ON f.dimproductid = p.dimproductid
WHERE s.storename IN ('Store Number 10', 'Store Number 21')
GROUP BY f.year, p.productname, s.storename
ORDER BY product_name
