SELECT day_name, store_name, year, CAST(sum(daily_sales) AS DOUBLE) / count(daily_sales) AS daily_average
FROM day_sales GROUP BY day_name, store_name, year ORDER BY daily_average DESC
