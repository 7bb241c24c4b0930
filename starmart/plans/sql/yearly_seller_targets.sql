SELECT DISTINCT target_year, store_name, target_amount FROM reported_store_targets ORDER BY store_name
