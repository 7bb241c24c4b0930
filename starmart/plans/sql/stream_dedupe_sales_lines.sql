SELECT * FROM dedupe_sales_lines
