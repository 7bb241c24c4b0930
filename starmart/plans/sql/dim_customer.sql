-- Customer dimension: distinct projected customer records at a known location.
WITH src AS (
    SELECT DISTINCT l.dimlocationid, c.customer_id AS customerid,
           c.firstname || ' ' || c.lastname AS customerfullname,
           c.firstname AS customerfirstname, c.lastname AS customerlastname, c.gender AS customergender
    FROM stage_customer c
    JOIN dim_location l
      ON c.address = l.address AND c.city = l.city AND c.postal_code = l.postalcode
     AND c.stateprovince = l.state_province AND c.country = l.country AND l.dimlocationid <> -1
)
SELECT row_number() OVER (ORDER BY customerid NULLS FIRST, dimlocationid NULLS FIRST, customerfullname NULLS FIRST,
                                   customerfirstname NULLS FIRST, customerlastname NULLS FIRST,
                                   customergender NULLS FIRST) AS dimcustomerid,
       *
FROM src
UNION ALL
SELECT -1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown'
