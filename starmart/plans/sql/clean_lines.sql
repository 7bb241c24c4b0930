-- The latest record of every line, with the latest header of its transaction.
WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY sales_detail_id
        ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST, sales_header DESC NULLS LAST,
                 product_id DESC NULLS LAST, sales_quantity DESC NULLS LAST, sales_amount DESC NULLS LAST,
                 created_by DESC NULLS LAST, modified_by DESC NULLS LAST) AS place
    FROM stage_sales_detail WHERE sales_detail_id IS NOT NULL
), headers AS (
    SELECT *, row_number() OVER (
        PARTITION BY sales_header
        ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST, date DESC NULLS LAST,
                 channel_id DESC NULLS LAST, store_id DESC NULLS LAST, customer_id DESC NULLS LAST,
                 reseller_id DESC NULLS LAST, created_by DESC NULLS LAST, modified_by DESC NULLS LAST) AS place
    FROM stage_sales_header WHERE sales_header IS NOT NULL
), days AS (
    SELECT raw_date, any_value(sale_date) AS sale_date FROM sale_dates
    WHERE sale_date BETWEEN DATE '2013-01-01' AND DATE '2014-12-31' GROUP BY raw_date
)
SELECT l.sales_detail_id, l.sales_header, CAST(round(l.sales_amount) AS BIGINT) AS amount,
       h.channel_id, h.customer_id, d.sale_date, h.date AS raw_date
FROM lines l JOIN headers h ON l.sales_header = h.sales_header AND h.place = 1
LEFT JOIN days d ON h.date = d.raw_date
WHERE l.place = 1
