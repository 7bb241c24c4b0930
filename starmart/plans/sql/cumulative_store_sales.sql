WITH daily AS (
    SELECT store_name, year, dimsaledateid, sum(salesamount) AS day_amount
    FROM known_store_sales GROUP BY store_name, year, dimsaledateid
)
SELECT store_name, CAST(strptime(CAST(dimsaledateid AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date,
       CAST(day_amount AS BIGINT) AS day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY store_name, year ORDER BY dimsaledateid
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_amount
FROM daily
