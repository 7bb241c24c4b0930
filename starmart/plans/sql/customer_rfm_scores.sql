WITH customers AS (
    SELECT customer_id, CAST(DATE '2014-12-31' - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT sales_header) AS purchases, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
    FROM clean_lines
    WHERE sale_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM stage_customer)
    GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
