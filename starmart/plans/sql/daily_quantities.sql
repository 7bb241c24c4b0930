SELECT DISTINCT strftime(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d'), '%A, %B  %d, %Y') AS full_date_desc,
       f.salesquantity AS sales_quantity, p.productname AS product_name, s.storename AS store_name
FROM dated_sales f
JOIN dim_store s ON f.dimstoreid = s.dimstoreid
JOIN dim_product p ON f.dimproductid = p.dimproductid
WHERE s.storename IN ('Store Number 10', 'Store Number 21')
ORDER BY sales_quantity DESC
