SELECT customer_id,
       count(DISTINCT (address, city, postal_code, stateprovince, country, firstname, lastname, gender)) AS records,
       count(*) AS rows,
       count(DISTINCT (address, city, postal_code, stateprovince, country)) AS addresses
FROM stage_customer GROUP BY customer_id
HAVING count(DISTINCT (address, city, postal_code, stateprovince, country, firstname, lastname, gender)) >= 2
