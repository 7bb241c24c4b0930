WITH active AS (
    SELECT DISTINCT f.store_name, c.customerid AS customer_id, f.year
    FROM known_store_sales f JOIN dim_customer c ON f.dimcustomerid = c.dimcustomerid
    WHERE f.dimcustomerid <> -1
), counted AS (
    SELECT a.store_name, a.year, count(*) AS customers, count(n.customer_id) AS retained
    FROM active a
    LEFT JOIN active n ON n.store_name = a.store_name AND n.customer_id = a.customer_id AND n.year = a.year + 1
    GROUP BY a.store_name, a.year
)
SELECT store_name, year, customers, CASE WHEN year < 2014 THEN retained END AS retained_next_year,
       CASE WHEN year < 2014 THEN CAST(retained AS DOUBLE) / customers END AS retention_rate
FROM counted
