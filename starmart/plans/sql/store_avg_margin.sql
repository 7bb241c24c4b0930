SELECT CASE WHEN count(m.margin_percent) > 0
            THEN CAST(sum(CAST(m.margin_percent AS DECIMAL(38, 10))) AS DOUBLE) / count(m.margin_percent)
       END AS avg_margin,
       CAST(m.dimsaledateid // 10000 AS INTEGER) AS year, s.storename AS store_name
FROM sales_with_margin m JOIN dim_store s ON m.dimstoreid = s.dimstoreid
WHERE m.dimsaledateid <> -1
GROUP BY 2, 3
