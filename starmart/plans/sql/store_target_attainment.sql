WITH targets AS (
    SELECT s.storename AS store_name, CAST(t.dimtargetdateid // 10000 AS INTEGER) AS year,
           sum(t.salestargetamount) AS target_amount
    FROM fact_srcsalestarget t JOIN dim_store s ON t.dimstoreid = s.dimstoreid
    WHERE t.dimstoreid <> -1 AND t.dimtargetdateid <> -1
    GROUP BY 1, 2
), actual AS (
    SELECT store_name, year, sum(salesamount) AS amount FROM known_store_sales GROUP BY 1, 2
)
SELECT t.store_name, t.year, t.target_amount, CAST(coalesce(a.amount, 0) AS BIGINT) AS sales_amount,
       CASE WHEN t.target_amount <> 0 THEN CAST(coalesce(a.amount, 0) AS DOUBLE) / t.target_amount * 100 END
           AS attainment_percent
FROM targets t LEFT JOIN actual a ON t.store_name = a.store_name AND t.year = a.year
