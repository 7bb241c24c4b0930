WITH versions AS (
    SELECT sales_detail_id,
           count(DISTINCT (sales_header, product_id, sales_quantity, sales_amount, created_date, created_by,
                           modified_date, modified_by)) AS versions
    FROM stage_sales_detail WHERE sales_detail_id IS NOT NULL GROUP BY sales_detail_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY sales_detail_id
        ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST, sales_header DESC NULLS LAST,
                 product_id DESC NULLS LAST, sales_quantity DESC NULLS LAST, sales_amount DESC NULLS LAST,
                 created_by DESC NULLS LAST, modified_by DESC NULLS LAST) AS rn
    FROM stage_sales_detail WHERE sales_detail_id IS NOT NULL
)
SELECT r.sales_detail_id, r.sales_header, r.product_id, r.sales_quantity, r.sales_amount, r.modified_date, v.versions
FROM ranked r JOIN versions v USING (sales_detail_id) WHERE r.rn = 1
