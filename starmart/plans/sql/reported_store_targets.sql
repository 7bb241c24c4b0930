-- Seller target rows of stores 10 and 21 inside the calendar.
SELECT CAST(t.dimtargetdateid // 10000 AS INTEGER) AS target_year, s.storename AS store_name,
       t.salestargetamount AS target_amount
FROM fact_srcsalestarget t JOIN dim_store s ON t.dimstoreid = s.dimstoreid
WHERE t.dimtargetdateid <> -1 AND s.storename IN ('Store Number 10', 'Store Number 21')
