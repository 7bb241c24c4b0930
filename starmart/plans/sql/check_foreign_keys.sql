-- References in the feeds that name no parent row, per link.
SELECT 'stage_channel.channel_category_id -> stage_channel_category.channel_category_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE channel_category_id NOT IN (SELECT channel_category_id FROM stage_channel_category WHERE channel_category_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT channel_category_id) FILTER (WHERE channel_category_id NOT IN (SELECT channel_category_id FROM stage_channel_category WHERE channel_category_id IS NOT NULL)) AS orphan_values
FROM stage_channel WHERE channel_category_id IS NOT NULL
UNION ALL
SELECT 'stage_product.product_type -> stage_product_type.product_type_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE product_type NOT IN (SELECT product_type_id FROM stage_product_type WHERE product_type_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_type) FILTER (WHERE product_type NOT IN (SELECT product_type_id FROM stage_product_type WHERE product_type_id IS NOT NULL)) AS orphan_values
FROM stage_product WHERE product_type IS NOT NULL
UNION ALL
SELECT 'stage_product_type.product_category_id -> stage_product_category.product_category_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE product_category_id NOT IN (SELECT product_category_id FROM stage_product_category WHERE product_category_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_category_id) FILTER (WHERE product_category_id NOT IN (SELECT product_category_id FROM stage_product_category WHERE product_category_id IS NOT NULL)) AS orphan_values
FROM stage_product_type WHERE product_category_id IS NOT NULL
UNION ALL
SELECT 'stage_sales_detail.sales_header -> stage_sales_header.sales_header' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE sales_header NOT IN (SELECT sales_header FROM stage_sales_header WHERE sales_header IS NOT NULL)) AS orphan_rows,
       count(DISTINCT sales_header) FILTER (WHERE sales_header NOT IN (SELECT sales_header FROM stage_sales_header WHERE sales_header IS NOT NULL)) AS orphan_values
FROM stage_sales_detail WHERE sales_header IS NOT NULL
UNION ALL
SELECT 'stage_sales_detail.product_id -> stage_product.product_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM stage_product WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM stage_product WHERE product_id IS NOT NULL)) AS orphan_values
FROM stage_sales_detail WHERE product_id IS NOT NULL
UNION ALL
SELECT 'stage_target_data_product.product_id -> stage_product.product_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM stage_product WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM stage_product WHERE product_id IS NOT NULL)) AS orphan_values
FROM stage_target_data_product WHERE product_id IS NOT NULL
UNION ALL
SELECT 'stage_sales_header.channel_id -> stage_channel.channel_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE channel_id NOT IN (SELECT channel_id FROM stage_channel WHERE channel_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT channel_id) FILTER (WHERE channel_id NOT IN (SELECT channel_id FROM stage_channel WHERE channel_id IS NOT NULL)) AS orphan_values
FROM stage_sales_header WHERE channel_id IS NOT NULL
UNION ALL
SELECT 'stage_sales_header.store_id -> stage_store.store_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stage_store WHERE store_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT store_id) FILTER (WHERE store_id NOT IN (SELECT store_id FROM stage_store WHERE store_id IS NOT NULL)) AS orphan_values
FROM stage_sales_header WHERE store_id IS NOT NULL
UNION ALL
SELECT 'stage_sales_header.customer_id -> stage_customer.customer_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM stage_customer WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM stage_customer WHERE customer_id IS NOT NULL)) AS orphan_values
FROM stage_sales_header WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'stage_sales_header.reseller_id -> stage_reseller.reseller_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE reseller_id NOT IN (SELECT reseller_id FROM stage_reseller WHERE reseller_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT reseller_id) FILTER (WHERE reseller_id NOT IN (SELECT reseller_id FROM stage_reseller WHERE reseller_id IS NOT NULL)) AS orphan_values
FROM stage_sales_header WHERE reseller_id IS NOT NULL
