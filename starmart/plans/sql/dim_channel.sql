-- Channel dimension: channels with a category.
WITH src AS (
    SELECT c.channel_id AS channelid, c.channel_category_id AS channelcategoryid,
           c.channel AS channelname, k.channel_category AS channelcategory
    FROM stage_channel c JOIN stage_channel_category k ON c.channel_category_id = k.channel_category_id
)
SELECT row_number() OVER (ORDER BY channelid NULLS FIRST, channelcategoryid NULLS FIRST, channelname NULLS FIRST,
                                   channelcategory NULLS FIRST) AS dimchannelid,
       *
FROM src
UNION ALL
SELECT -1, -1, -1, 'Unknown', 'Unknown'
