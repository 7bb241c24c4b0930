-- Product target fact: yearly unit targets keyed to the product and 1 January (-1 outside 2013-2014).
SELECT coalesce(p.dimproductid, -1) AS dimproductid,
       CAST(CASE WHEN t.year IN (2013, 2014) THEN t.year * 10000 + 101 ELSE -1 END AS INTEGER) AS dimtargetdateid,
       t.sales_quantity_target AS producttargetsalesquantity
FROM stage_target_data_product t
LEFT JOIN dim_product p ON t.product_id = p.productid AND p.dimproductid <> -1
WHERE t.sales_quantity_target IS NOT NULL
