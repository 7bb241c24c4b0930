-- Seller target fact: each target row once per combination of channel, reseller and store matches.
SELECT coalesce(s.dimstoreid, -1) AS dimstoreid,
       coalesce(r.dimresellerid, -1) AS dimresellerid,
       coalesce(c.dimchannelid, -1) AS dimchannelid,
       CAST(CASE WHEN t.year IN (2013, 2014) THEN t.year * 10000 + 101 ELSE -1 END AS INTEGER) AS dimtargetdateid,
       CAST(t.target_sales_amount AS DOUBLE) AS salestargetamount
FROM stage_target_data_channel t
LEFT JOIN dim_channel c
  ON lower(replace(c.channelname, '-', '')) = lower(replace(t.channel_name, '-', '')) AND c.dimchannelid <> -1
LEFT JOIN dim_reseller r ON r.resellername = t.target_name AND r.dimresellerid <> -1
LEFT JOIN dim_store s
  ON CAST(s.storenumber AS VARCHAR) = CASE t.target_name
        WHEN 'Store Number 5' THEN '5' WHEN 'Store Number 8' THEN '8' WHEN 'Store Number 10' THEN '10'
        WHEN 'Store Number 21' THEN '21' WHEN 'Store Number 34' THEN '34' WHEN 'Store Number 39' THEN '39'
        ELSE t.target_name END
 AND s.dimstoreid <> -1
WHERE t.target_sales_amount IS NOT NULL
