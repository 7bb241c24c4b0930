SELECT productcategory AS product_category,
       CASE WHEN count(productprofitmarginunitpercent) > 0
            THEN CAST(sum(CAST(productprofitmarginunitpercent AS DECIMAL(38, 10))) AS DOUBLE)
                 / count(productprofitmarginunitpercent) END AS avg_margin
FROM dim_product
GROUP BY productcategory
ORDER BY avg_margin DESC NULLS LAST
