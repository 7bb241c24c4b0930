SELECT CAST(sum(CAST(percentage AS DECIMAL(38, 10))) AS DOUBLE) AS total_performance
FROM target_attainment WHERE target_year = 2013
