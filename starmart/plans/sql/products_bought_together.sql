WITH baskets AS (
    SELECT DISTINCT sales_header, product_id FROM stage_sales_detail
    WHERE sales_quantity > 0 AND product_id IS NOT NULL AND sales_header IS NOT NULL
), held AS (
    SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS transactions
    FROM baskets a JOIN baskets b ON a.sales_header = b.sales_header AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, transactions, transactions / a.n AS share_of_a, transactions / b.n AS share_of_b,
       CAST(transactions AS DOUBLE) * (SELECT count(DISTINCT sales_header) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN held a ON product_a = a.product_id JOIN held b ON product_b = b.product_id
