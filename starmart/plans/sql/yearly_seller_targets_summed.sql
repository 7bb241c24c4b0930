SELECT target_year, store_name, sum(target_amount) AS target_amount, count(*) AS target_rows
FROM reported_store_targets GROUP BY target_year, store_name
