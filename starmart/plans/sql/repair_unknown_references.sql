-- Values that match no member, compared with all member texts regardless of case, spaces and hyphens.
WITH missed AS (
    SELECT 'customer_id' AS column_name, customer_id AS value FROM stage_sales_header
    WHERE customer_id NOT IN (SELECT customerid FROM dim_customer WHERE dimcustomerid <> -1)
    UNION ALL
    SELECT 'reseller_id', reseller_id FROM stage_sales_header
    WHERE reseller_id NOT IN (SELECT resellerid FROM dim_reseller WHERE dimresellerid <> -1)
    UNION ALL
    SELECT 'channel_name', channel_name FROM stage_target_data_channel
    WHERE lower(replace(channel_name, '-', '')) NOT IN (SELECT lower(replace(channelname, '-', '')) FROM dim_channel WHERE dimchannelid <> -1)
    UNION ALL
    SELECT 'target_name', target_name FROM stage_target_data_channel
    WHERE target_name NOT IN (SELECT resellername FROM dim_reseller WHERE dimresellerid <> -1)
      AND CASE WHEN target_name IN ('Store Number 5', 'Store Number 8', 'Store Number 10', 'Store Number 21', 'Store Number 34', 'Store Number 39')
               THEN replace(target_name, 'Store Number ', '') ELSE target_name END
          NOT IN (SELECT CAST(storenumber AS VARCHAR) FROM dim_store WHERE dimstoreid <> -1)
), members AS (
    SELECT 'customer_id' AS column_name, customerid AS name FROM dim_customer WHERE dimcustomerid <> -1
    UNION SELECT 'reseller_id', resellerid FROM dim_reseller WHERE dimresellerid <> -1
    UNION SELECT 'channel_name', channelname FROM dim_channel WHERE dimchannelid <> -1
    UNION SELECT 'target_name', storename FROM dim_store WHERE dimstoreid <> -1
    UNION SELECT 'target_name', resellername FROM dim_reseller WHERE dimresellerid <> -1
), counted AS (
    SELECT column_name, value, count(*) AS row_count FROM missed GROUP BY ALL
)
SELECT c.column_name, c.value, c.row_count, count(m.name) AS candidates, CASE WHEN count(m.name) = 1 THEN min(m.name) END AS member
FROM counted c LEFT JOIN members m
  ON m.column_name = c.column_name AND lower(replace(replace(m.name, ' ', ''), '-', '')) = lower(replace(replace(c.value, ' ', ''), '-', ''))
GROUP BY ALL
