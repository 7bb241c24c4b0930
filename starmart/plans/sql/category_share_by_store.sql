WITH c AS (
    SELECT f.store_name, f.year, p.productcategory AS product_category, sum(f.salesamount) AS category_amount
    FROM known_store_sales f JOIN dim_product p ON f.dimproductid = p.dimproductid
    GROUP BY 1, 2, 3
)
SELECT store_name, year, product_category, CAST(category_amount AS BIGINT) AS category_amount,
       CASE WHEN sum(category_amount) OVER (PARTITION BY store_name, year) <> 0
            THEN CAST(category_amount AS DOUBLE) / CAST(sum(category_amount) OVER (PARTITION BY store_name, year) AS DOUBLE)
       END AS amount_share
FROM c
