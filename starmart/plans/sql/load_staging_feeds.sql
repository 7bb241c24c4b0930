-- Rows per feed, and those with any text value over 255 characters.
SELECT 'stage_channel_category' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(channel_category) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(channel_category) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_channel_category
UNION ALL
SELECT 'stage_channel' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(channel) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(channel) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_channel
UNION ALL
SELECT 'stage_product_category' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(product_category) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(product_category) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_product_category
UNION ALL
SELECT 'stage_product_type' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(product_type) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(product_type) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_product_type
UNION ALL
SELECT 'stage_product' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(product) > 255, false) OR coalesce(length(color) > 255, false) OR coalesce(length(style) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(product) > 255, false) OR coalesce(length(color) > 255, false) OR coalesce(length(style) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_product
UNION ALL
SELECT 'stage_store' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(store_manager) > 255, false) OR coalesce(length(address) > 255, false) OR coalesce(length(city) > 255, false) OR coalesce(length(stateprovince) > 255, false) OR coalesce(length(country) > 255, false) OR coalesce(length(phone_number) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(store_manager) > 255, false) OR coalesce(length(address) > 255, false) OR coalesce(length(city) > 255, false) OR coalesce(length(stateprovince) > 255, false) OR coalesce(length(country) > 255, false) OR coalesce(length(phone_number) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_store
UNION ALL
SELECT 'stage_reseller' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(reseller_id) > 255, false) OR coalesce(length(contact) > 255, false) OR coalesce(length(email_address) > 255, false) OR coalesce(length(address) > 255, false) OR coalesce(length(city) > 255, false) OR coalesce(length(stateprovince) > 255, false) OR coalesce(length(country) > 255, false) OR coalesce(length(phone_number) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false) OR coalesce(length(reseller_name) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(reseller_id) > 255, false) OR coalesce(length(contact) > 255, false) OR coalesce(length(email_address) > 255, false) OR coalesce(length(address) > 255, false) OR coalesce(length(city) > 255, false) OR coalesce(length(stateprovince) > 255, false) OR coalesce(length(country) > 255, false) OR coalesce(length(phone_number) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false) OR coalesce(length(reseller_name) > 255, false)) AS rows_rejected FROM stage_reseller
UNION ALL
SELECT 'stage_customer' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(customer_id) > 255, false) OR coalesce(length(firstname) > 255, false) OR coalesce(length(lastname) > 255, false) OR coalesce(length(gender) > 255, false) OR coalesce(length(email_address) > 255, false) OR coalesce(length(address) > 255, false) OR coalesce(length(city) > 255, false) OR coalesce(length(stateprovince) > 255, false) OR coalesce(length(country) > 255, false) OR coalesce(length(phone_number) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(customer_id) > 255, false) OR coalesce(length(firstname) > 255, false) OR coalesce(length(lastname) > 255, false) OR coalesce(length(gender) > 255, false) OR coalesce(length(email_address) > 255, false) OR coalesce(length(address) > 255, false) OR coalesce(length(city) > 255, false) OR coalesce(length(stateprovince) > 255, false) OR coalesce(length(country) > 255, false) OR coalesce(length(phone_number) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_customer
UNION ALL
SELECT 'stage_sales_header' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(date) > 255, false) OR coalesce(length(customer_id) > 255, false) OR coalesce(length(reseller_id) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(date) > 255, false) OR coalesce(length(customer_id) > 255, false) OR coalesce(length(reseller_id) > 255, false) OR coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_sales_header
UNION ALL
SELECT 'stage_sales_detail' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(created_date) > 255, false) OR coalesce(length(created_by) > 255, false) OR coalesce(length(modified_date) > 255, false) OR coalesce(length(modified_by) > 255, false)) AS rows_rejected FROM stage_sales_detail
UNION ALL
SELECT 'stage_target_data_channel' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(channel_name) > 255, false) OR coalesce(length(target_name) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(channel_name) > 255, false) OR coalesce(length(target_name) > 255, false)) AS rows_rejected FROM stage_target_data_channel
UNION ALL
SELECT 'stage_target_data_product' AS feed, count(*) AS rows_read, count(*) FILTER (WHERE NOT (coalesce(length(product) > 255, false))) AS rows_loaded, count(*) FILTER (WHERE coalesce(length(product) > 255, false)) AS rows_rejected FROM stage_target_data_product
