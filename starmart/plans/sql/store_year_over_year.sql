WITH t AS (
    SELECT store_name,
           coalesce(sum(CASE WHEN year = 2013 THEN salesamount END), 0) AS a13,
           coalesce(sum(CASE WHEN year = 2014 THEN salesamount END), 0) AS a14,
           coalesce(CAST(sum(CAST(CASE WHEN year = 2013 THEN saletotalprofit END AS DECIMAL(38, 6))) AS DOUBLE), 0) AS p13,
           coalesce(CAST(sum(CAST(CASE WHEN year = 2014 THEN saletotalprofit END AS DECIMAL(38, 6))) AS DOUBLE), 0) AS p14
    FROM known_store_sales WHERE year IN (2013, 2014)
    GROUP BY store_name
)
SELECT store_name, CAST(a13 AS BIGINT) AS amount_2013, CAST(a14 AS BIGINT) AS amount_2014,
       p13 AS profit_2013, p14 AS profit_2014,
       CASE WHEN a13 <> 0 THEN CAST(a14 - a13 AS DOUBLE) / CAST(a13 AS DOUBLE) * 100 END AS growth_percent
FROM t
