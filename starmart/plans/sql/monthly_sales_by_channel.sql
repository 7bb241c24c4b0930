SELECT strftime(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d'), '%Y-%m') AS yearmonth,
       ch.channelname AS channel_name, ch.channelcategory AS channel_category,
       CAST(sum(f.salesamount) AS BIGINT) AS total_amount, CAST(sum(f.salesquantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit, count(*) AS lines
FROM dated_sales f JOIN dim_channel ch ON f.dimchannelid = ch.dimchannelid
GROUP BY 1, 2, 3
