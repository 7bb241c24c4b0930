WITH targets AS (
    SELECT dimresellerid, CAST(dimtargetdateid // 10000 AS INTEGER) AS year, sum(salestargetamount) AS target_amount
    FROM fact_srcsalestarget
    WHERE dimresellerid <> -1 AND dimtargetdateid <> -1
    GROUP BY 1, 2
), actual AS (
    SELECT dimresellerid, year, sum(salesamount) AS amount FROM dated_sales WHERE dimresellerid <> -1 GROUP BY 1, 2
)
SELECT r.resellerid AS reseller_id, r.resellername AS reseller_name, t.year, t.target_amount,
       CAST(coalesce(a.amount, 0) AS BIGINT) AS sales_amount,
       CASE WHEN t.target_amount <> 0 THEN CAST(coalesce(a.amount, 0) AS DOUBLE) / t.target_amount * 100 END
           AS attainment_percent
FROM targets t
LEFT JOIN actual a ON t.dimresellerid = a.dimresellerid AND t.year = a.year
JOIN dim_reseller r ON t.dimresellerid = r.dimresellerid
