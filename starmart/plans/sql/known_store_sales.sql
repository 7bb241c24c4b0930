-- Dated sales of known stores with the store's name and number.
SELECT f.*, s.storename AS store_name, s.storenumber AS store_number
FROM dated_sales f JOIN dim_store s ON f.dimstoreid = s.dimstoreid
WHERE f.dimstoreid <> -1
