-- Nulls and over-long text of the staging columns that feed NOT NULL warehouse columns.
SELECT 'stage_customer' AS feed, 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, count(*) FILTER (WHERE length(address) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE length(city) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'stateprovince' AS column_name, count(*) FILTER (WHERE stateprovince IS NULL) AS null_count, count(*) FILTER (WHERE length(stateprovince) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE length(country) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) FILTER (WHERE length(customer_id) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'firstname' AS column_name, count(*) FILTER (WHERE firstname IS NULL) AS null_count, count(*) FILTER (WHERE length(firstname) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'lastname' AS column_name, count(*) FILTER (WHERE lastname IS NULL) AS null_count, count(*) FILTER (WHERE length(lastname) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_customer' AS feed, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count, count(*) FILTER (WHERE length(gender) > 255) AS too_long FROM stage_customer
UNION ALL
SELECT 'stage_store' AS feed, 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, count(*) FILTER (WHERE length(address) > 255) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE length(city) > 255) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'stateprovince' AS column_name, count(*) FILTER (WHERE stateprovince IS NULL) AS null_count, count(*) FILTER (WHERE length(stateprovince) > 255) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE length(country) > 255) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'store_id' AS column_name, count(*) FILTER (WHERE store_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'store_number' AS column_name, count(*) FILTER (WHERE store_number IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_store' AS feed, 'store_manager' AS column_name, count(*) FILTER (WHERE store_manager IS NULL) AS null_count, count(*) FILTER (WHERE length(store_manager) > 255) AS too_long FROM stage_store
UNION ALL
SELECT 'stage_reseller' AS feed, 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, count(*) FILTER (WHERE length(address) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE length(city) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'stateprovince' AS column_name, count(*) FILTER (WHERE stateprovince IS NULL) AS null_count, count(*) FILTER (WHERE length(stateprovince) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE length(country) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'reseller_id' AS column_name, count(*) FILTER (WHERE reseller_id IS NULL) AS null_count, count(*) FILTER (WHERE length(reseller_id) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'reseller_name' AS column_name, count(*) FILTER (WHERE reseller_name IS NULL) AS null_count, count(*) FILTER (WHERE length(reseller_name) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'contact' AS column_name, count(*) FILTER (WHERE contact IS NULL) AS null_count, count(*) FILTER (WHERE length(contact) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL) AS null_count, count(*) FILTER (WHERE length(phone_number) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_reseller' AS feed, 'email_address' AS column_name, count(*) FILTER (WHERE email_address IS NULL) AS null_count, count(*) FILTER (WHERE length(email_address) > 255) AS too_long FROM stage_reseller
UNION ALL
SELECT 'stage_product' AS feed, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_product
UNION ALL
SELECT 'stage_product' AS feed, 'product' AS column_name, count(*) FILTER (WHERE product IS NULL) AS null_count, count(*) FILTER (WHERE length(product) > 255) AS too_long FROM stage_product
UNION ALL
SELECT 'stage_product' AS feed, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_product
UNION ALL
SELECT 'stage_product' AS feed, 'cost' AS column_name, count(*) FILTER (WHERE cost IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_product
UNION ALL
SELECT 'stage_product' AS feed, 'wholesale_price' AS column_name, count(*) FILTER (WHERE wholesale_price IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_product
UNION ALL
SELECT 'stage_sales_detail' AS feed, 'sales_detail_id' AS column_name, count(*) FILTER (WHERE sales_detail_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_sales_detail
UNION ALL
SELECT 'stage_sales_detail' AS feed, 'sales_quantity' AS column_name, count(*) FILTER (WHERE sales_quantity IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_sales_detail
UNION ALL
SELECT 'stage_sales_detail' AS feed, 'sales_amount' AS column_name, count(*) FILTER (WHERE sales_amount IS NULL) AS null_count, CAST(0 AS BIGINT) AS too_long FROM stage_sales_detail
