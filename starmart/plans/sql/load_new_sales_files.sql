SELECT * FROM stage_sales_detail
