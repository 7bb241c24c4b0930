WITH spellings AS (
    SELECT channel_name, count(*) AS target_rows FROM stage_target_data_channel GROUP BY channel_name
)
SELECT s.channel_name, lower(replace(s.channel_name, '-', '')) AS normalized, coalesce(c.channelid, -1) AS channel_id,
       s.target_rows
FROM spellings s
LEFT JOIN (
    SELECT lower(replace(channelname, '-', '')) AS norm, min(channelid) AS channelid
    FROM dim_channel WHERE dimchannelid <> -1 GROUP BY 1
) c ON c.norm = lower(replace(s.channel_name, '-', ''))
