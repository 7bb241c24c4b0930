-- Reseller dimension: resellers at a known location.
WITH src AS (
    SELECT l.dimlocationid, r.reseller_id AS resellerid, r.reseller_name AS resellername,
           r.contact AS contactname, r.phone_number AS phonenumber, r.email_address AS email
    FROM stage_reseller r
    JOIN dim_location l
      ON r.address = l.address AND r.city = l.city AND r.postal_code = l.postalcode
     AND r.stateprovince = l.state_province AND r.country = l.country AND l.dimlocationid <> -1
)
SELECT row_number() OVER (ORDER BY resellerid NULLS FIRST, dimlocationid NULLS FIRST, resellername NULLS FIRST,
                                   contactname NULLS FIRST, phonenumber NULLS FIRST, email NULLS FIRST) AS dimresellerid,
       *
FROM src
UNION ALL
SELECT -1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown'
