SELECT sales_detail_id, sales_header, product_id, sales_quantity, sales_amount
FROM stage_sales_detail l
WHERE NOT EXISTS (SELECT 1 FROM stage_sales_header h WHERE h.sales_header = l.sales_header)
