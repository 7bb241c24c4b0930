SELECT * FROM stage_sales_header
