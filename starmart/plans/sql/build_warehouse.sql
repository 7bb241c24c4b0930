SELECT 'dim_location' AS table_name, count(*) AS row_count FROM dim_location
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_reseller', count(*) FROM dim_reseller
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_productsalestarget', count(*) FROM fact_productsalestarget
UNION ALL SELECT 'fact_srcsalestarget', count(*) FROM fact_srcsalestarget
UNION ALL SELECT 'fact_salesactual', count(*) FROM fact_salesactual
