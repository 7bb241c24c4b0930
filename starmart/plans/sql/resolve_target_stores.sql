WITH names AS (
    SELECT target_name, count(*) AS target_rows,
           CASE target_name
               WHEN 'Store Number 5' THEN '5' WHEN 'Store Number 8' THEN '8' WHEN 'Store Number 10' THEN '10'
               WHEN 'Store Number 21' THEN '21' WHEN 'Store Number 34' THEN '34' WHEN 'Store Number 39' THEN '39'
               ELSE target_name END AS label
    FROM stage_target_data_channel GROUP BY target_name
)
SELECT n.target_name, n.label,
       (SELECT count(*) FROM dim_store s WHERE s.dimstoreid <> -1 AND CAST(s.storenumber AS VARCHAR) = n.label)
           AS matched_stores,
       n.target_rows
FROM names n
