WITH c AS (
    SELECT ch.channelcategory AS channel_category, f.year, sum(f.salesamount) AS total_amount,
           CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit
    FROM dated_sales f JOIN dim_channel ch ON f.dimchannelid = ch.dimchannelid
    GROUP BY 1, 2
)
SELECT channel_category, year, CAST(total_amount AS BIGINT) AS total_amount, total_profit,
       CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY year) AS DOUBLE) AS amount_share
FROM c
