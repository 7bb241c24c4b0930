SELECT l.sales_detail_id, l.sales_header, l.product_id, l.sales_quantity, l.sales_amount,
       h.date, h.channel_id, h.store_id, h.customer_id, h.reseller_id
FROM stage_sales_detail l JOIN stage_sales_header h ON l.sales_header = h.sales_header
