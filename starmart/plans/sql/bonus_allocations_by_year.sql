SELECT a.store_name, a.target_year AS year, a.percentage, b.total_performance,
       CASE WHEN b.total_performance <> 0 THEN a.percentage / b.total_performance END AS share,
       CASE WHEN b.total_performance <> 0 THEN a.percentage / b.total_performance END * 2000000.0 AS bonus
FROM target_attainment a JOIN bonus_total_by_year b ON a.target_year = b.year
