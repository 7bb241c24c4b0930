SELECT s.storename AS store_name, CAST(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date,
       count(*) AS lines, CAST(sum(f.salesquantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.salesamount) AS BIGINT) AS total_amount
FROM fact_salesactual f JOIN dim_store s ON f.dimstoreid = s.dimstoreid
WHERE f.dimstoreid <> -1 AND f.dimsaledateid <> -1
GROUP BY 1, 2
