WITH totals AS (
    SELECT target_year, CAST(sum(CAST(percentage AS DECIMAL(38, 10))) AS DOUBLE) AS total_performance
    FROM target_attainment_corrected GROUP BY target_year
)
SELECT a.store_name, a.target_year AS year, a.percentage, t.total_performance,
       CASE WHEN t.total_performance <> 0 THEN a.percentage / t.total_performance END AS share,
       CASE WHEN t.total_performance <> 0 THEN a.percentage / t.total_performance END * 2000000.0 AS bonus
FROM target_attainment_corrected a JOIN totals t ON a.target_year = t.target_year
