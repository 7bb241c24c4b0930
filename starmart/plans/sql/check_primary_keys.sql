-- Null or repeated natural keys per feed.
SELECT 'stage_customer' AS feed, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_customer t GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stage_store' AS feed, CAST(store_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_store t GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stage_reseller' AS feed, CAST(reseller_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_reseller t GROUP BY reseller_id HAVING reseller_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stage_product' AS feed, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_product t GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stage_channel' AS feed, CAST(channel_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_channel t GROUP BY channel_id HAVING channel_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stage_sales_header' AS feed, CAST(sales_header AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_sales_header t GROUP BY sales_header HAVING sales_header IS NULL OR count(*) > 1
UNION ALL
SELECT 'stage_sales_detail' AS feed, CAST(sales_detail_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM stage_sales_detail t GROUP BY sales_detail_id HAVING sales_detail_id IS NULL OR count(*) > 1
