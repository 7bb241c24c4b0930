SELECT ch.channelname AS channel_name, f.year, count(*) AS loss_lines,
       count(*) FILTER (WHERE f.salesquantity < 0) AS returns,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_loss
FROM dated_sales f JOIN dim_channel ch ON f.dimchannelid = ch.dimchannelid
WHERE f.saletotalprofit < 0
GROUP BY 1, 2
