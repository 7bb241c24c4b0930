SELECT DISTINCT CAST(t.dimtargetdateid // 10000 AS INTEGER) AS target_year,
       t.producttargetsalesquantity AS target_quantity, p.productname AS product_name
FROM fact_productsalestarget t JOIN dim_product p ON t.dimproductid = p.dimproductid
WHERE t.dimtargetdateid <> -1
ORDER BY product_name
