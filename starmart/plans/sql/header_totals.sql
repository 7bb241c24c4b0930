SELECT sales_header, count(*) AS line_rows, count(DISTINCT sales_detail_id) AS distinct_lines,
       CAST(sum(sales_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(sales_amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount,
       count(*) FILTER (WHERE sales_amount IS NULL) AS null_amounts
FROM stage_sales_detail GROUP BY sales_header
