-- One row per published view: its width and its rows.
SELECT 'v_dim_location' AS view_name, CAST(6 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_location
UNION ALL
SELECT 'v_dim_store' AS view_name, CAST(6 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_store
UNION ALL
SELECT 'v_dim_reseller' AS view_name, CAST(7 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_reseller
UNION ALL
SELECT 'v_dim_customer' AS view_name, CAST(7 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'v_dim_channel' AS view_name, CAST(5 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_channel
UNION ALL
SELECT 'v_dim_product' AS view_name, CAST(13 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_product
UNION ALL
SELECT 'v_dim_date' AS view_name, CAST(35 AS INTEGER) AS column_count, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'v_fact_productsalestarget' AS view_name, CAST(3 AS INTEGER) AS column_count, count(*) AS row_count FROM fact_productsalestarget
UNION ALL
SELECT 'v_fact_srcsalestarget' AS view_name, CAST(5 AS INTEGER) AS column_count, count(*) AS row_count FROM fact_srcsalestarget
UNION ALL
SELECT 'v_fact_salesactual' AS view_name, CAST(14 AS INTEGER) AS column_count, count(*) AS row_count FROM fact_salesactual
