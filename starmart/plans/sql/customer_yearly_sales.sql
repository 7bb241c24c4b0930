SELECT c.customerid AS customer_id, f.year, count(DISTINCT f.salesheaderid) AS headers, count(*) AS lines,
       CAST(sum(f.salesquantity) AS BIGINT) AS total_quantity, CAST(sum(f.salesamount) AS BIGINT) AS total_amount
FROM dated_sales f JOIN dim_customer c ON f.dimcustomerid = c.dimcustomerid
WHERE f.dimcustomerid <> -1
GROUP BY c.customerid, f.year
