WITH keyed AS (
    SELECT CASE WHEN dimsaledateid <> -1 THEN CAST(dimsaledateid // 10000 AS INTEGER) END AS sale_year, k.key_column, k.v
    FROM fact_salesactual f,
         (VALUES ('dimproductid'), ('dimstoreid'), ('dimresellerid'), ('dimcustomerid'), ('dimchannelid'),
                 ('dimsaledateid'), ('dimlocationid')) AS names(key_column),
         LATERAL (SELECT names.key_column,
                         CASE names.key_column WHEN 'dimproductid' THEN f.dimproductid WHEN 'dimstoreid' THEN f.dimstoreid
                              WHEN 'dimresellerid' THEN f.dimresellerid WHEN 'dimcustomerid' THEN f.dimcustomerid
                              WHEN 'dimchannelid' THEN f.dimchannelid WHEN 'dimsaledateid' THEN f.dimsaledateid
                              ELSE f.dimlocationid END AS v) k
)
SELECT key_column, sale_year, count(*) AS fact_rows, count(*) FILTER (WHERE v = -1) AS unknown_rows,
       CAST(count(*) FILTER (WHERE v = -1) AS DOUBLE) / count(*) AS unknown_share
FROM keyed GROUP BY key_column, sale_year
