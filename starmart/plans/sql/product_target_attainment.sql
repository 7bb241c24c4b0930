WITH targets AS (
    SELECT dimproductid, CAST(dimtargetdateid // 10000 AS INTEGER) AS year,
           sum(producttargetsalesquantity) AS target_quantity
    FROM fact_productsalestarget
    WHERE dimproductid <> -1 AND dimtargetdateid <> -1
    GROUP BY 1, 2
), sold AS (
    SELECT dimproductid, year, sum(salesquantity) AS sold FROM dated_sales GROUP BY 1, 2
)
SELECT p.productid AS product_id, t.year, CAST(t.target_quantity AS BIGINT) AS target_quantity,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold_quantity,
       CASE WHEN t.target_quantity <> 0 THEN CAST(coalesce(s.sold, 0) AS DOUBLE) / CAST(t.target_quantity AS DOUBLE) * 100 END
           AS attainment_percent
FROM targets t
LEFT JOIN sold s ON t.dimproductid = s.dimproductid AND t.year = s.year
JOIN dim_product p ON t.dimproductid = p.dimproductid
