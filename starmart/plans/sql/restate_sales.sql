WITH amounts AS (
    SELECT c.channelname AS channel_name, CASE WHEN f.dimsaledateid > 0 THEN f.dimsaledateid // 10000 END AS year,
           f.salesamount AS reported, NULL AS restated
    FROM fact_salesactual f JOIN dim_channel c ON f.dimchannelid = c.dimchannelid
    UNION ALL
    SELECT coalesce(c.channelname, 'Unknown'), year(l.sale_date), NULL, l.amount
    FROM clean_lines l LEFT JOIN dim_channel c ON l.channel_id = c.channelid AND c.dimchannelid <> -1
)
SELECT channel_name, CAST(year AS INTEGER) AS year, CAST(coalesce(sum(reported), 0) AS BIGINT) AS reported_amount,
       CAST(coalesce(sum(restated), 0) AS BIGINT) AS restated_amount,
       CAST(coalesce(sum(reported), 0) - coalesce(sum(restated), 0) AS BIGINT) AS difference
FROM amounts GROUP BY ALL
