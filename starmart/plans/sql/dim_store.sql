-- Store dimension: stores at a known location, named 'Store Number <n>'.
WITH src AS (
    SELECT l.dimlocationid, s.store_id AS sourcestoreid,
           'Store Number ' || CAST(s.store_number AS VARCHAR) AS storename,
           s.store_number AS storenumber, s.store_manager AS storemanager
    FROM stage_store s
    JOIN dim_location l
      ON s.address = l.address AND s.city = l.city AND s.postal_code = l.postalcode
     AND s.stateprovince = l.state_province AND s.country = l.country AND l.dimlocationid <> -1
)
SELECT row_number() OVER (ORDER BY sourcestoreid NULLS FIRST, storenumber NULLS FIRST, dimlocationid NULLS FIRST,
                                   storename NULLS FIRST, storemanager NULLS FIRST) AS dimstoreid,
       dimlocationid, sourcestoreid, storename, storenumber, storemanager
FROM src
UNION ALL
SELECT -1, -1, -1, 'Unknown', -1, 'Unknown'
