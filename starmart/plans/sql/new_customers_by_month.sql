WITH monthly AS (
    SELECT c.customerid, strftime(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d'), '%Y-%m') AS yearmonth,
           sum(f.salesamount) AS amount
    FROM dated_sales f JOIN dim_customer c ON f.dimcustomerid = c.dimcustomerid
    WHERE f.dimcustomerid <> -1
    GROUP BY 1, 2
), firsts AS (
    SELECT customerid, min(yearmonth) AS yearmonth FROM monthly GROUP BY customerid
)
SELECT m.yearmonth, count(*) AS new_customers, CAST(sum(m.amount) AS BIGINT) AS first_month_amount
FROM monthly m JOIN firsts USING (customerid, yearmonth)
GROUP BY m.yearmonth
