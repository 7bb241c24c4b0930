WITH u AS (
    SELECT f.store_name, f.year, p.productid AS product_id, p.productname AS product_name,
           sum(f.salesquantity) AS units
    FROM known_store_sales f JOIN dim_product p ON f.dimproductid = p.dimproductid
    GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, row_number() OVER (PARTITION BY store_name, year ORDER BY units DESC NULLS LAST, product_id) AS product_rank
    FROM u
)
SELECT store_name, year, CAST(product_rank AS INTEGER) AS product_rank, product_id, product_name,
       CAST(units AS BIGINT) AS units
FROM r WHERE product_rank <= 5
