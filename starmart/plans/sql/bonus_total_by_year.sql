SELECT target_year AS year, CAST(sum(CAST(percentage AS DECIMAL(38, 10))) AS DOUBLE) AS total_performance
FROM target_attainment GROUP BY target_year
