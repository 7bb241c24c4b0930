WITH b AS (
    SELECT ch.channelname AS channel_name, f.year, f.salesheaderid, count(*) AS n, sum(f.salesquantity) AS units
    FROM dated_sales f JOIN dim_channel ch ON f.dimchannelid = ch.dimchannelid
    GROUP BY 1, 2, 3
)
SELECT channel_name, year, count(*) AS headers, CAST(sum(n) AS DOUBLE) / count(*) AS avg_lines,
       max(n) AS max_lines, CAST(sum(units) AS DOUBLE) / count(*) AS avg_units
FROM b GROUP BY channel_name, year
