WITH targets AS (
    SELECT c.dimchannelid, CAST(t.year AS INTEGER) AS year, CAST(sum(t.target_sales_amount) AS DOUBLE) AS target_amount
    FROM stage_target_data_channel t
    JOIN resolve_target_channels r ON r.channel_name = t.channel_name
    JOIN dim_channel c ON c.channelid = r.channel_id AND c.dimchannelid <> -1
    WHERE t.year IN (2013, 2014)
    GROUP BY 1, 2
), actual AS (
    SELECT dimchannelid, year, sum(salesamount) AS amount FROM dated_sales WHERE dimchannelid <> -1 GROUP BY 1, 2
)
SELECT c.channelname AS channel_name, t.year, t.target_amount, CAST(coalesce(a.amount, 0) AS BIGINT) AS sales_amount,
       CASE WHEN t.target_amount <> 0 THEN CAST(coalesce(a.amount, 0) AS DOUBLE) / t.target_amount * 100 END
           AS attainment_percent
FROM targets t
LEFT JOIN actual a ON t.dimchannelid = a.dimchannelid AND t.year = a.year
JOIN dim_channel c ON t.dimchannelid = c.dimchannelid
