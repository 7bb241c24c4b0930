WITH per_store AS (
    SELECT store_name, count(*) AS n, sum(target_amount) AS total FROM yearly_seller_targets GROUP BY store_name
)
SELECT CASE WHEN p.total <> 0 THEN CAST(p.n AS DOUBLE) * c.sales_profits / p.total END * 100 AS percentage,
       c.sales_profits, c.target_year, c.store_name, c.target_amount
FROM sales_comparisons c JOIN per_store p ON c.store_name = p.store_name
