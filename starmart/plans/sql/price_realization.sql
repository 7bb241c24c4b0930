SELECT p.productid AS product_id, min(p.productretailprice) AS list_price, count(*) AS lines,
       CAST(sum(CAST(f.saleunitprice AS DECIMAL(38, 10))) AS DOUBLE) / count(f.saleunitprice) AS avg_unit_price,
       CAST(sum(CAST(f.saleunitprice * f.salesquantity AS DECIMAL(38, 10))) AS DOUBLE)
           / CAST(sum(f.salesquantity) AS DOUBLE) AS weighted_unit_price,
       count(*) FILTER (WHERE f.saleunitprice < p.productretailprice) AS below_list_lines
FROM fact_salesactual f JOIN dim_product p ON f.dimproductid = p.dimproductid
WHERE f.dimproductid <> -1 AND f.salesquantity > 0 AND f.saleunitprice IS NOT NULL
GROUP BY p.productid
