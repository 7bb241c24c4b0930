-- Accounts reachable from each other over shared emails or shared names and addresses.
WITH RECURSIVE cleaned AS (
    SELECT customer_id, nullif(trim(lower(email_address), ' '), '') AS email,
           nullif(trim(lower(firstname), ' '), '') AS firstname, nullif(trim(lower(lastname), ' '), '') AS lastname,
           nullif(trim(lower(address), ' '), '') AS address, nullif(trim(lower(city), ' '), '') AS city, postal_code,
           nullif(trim(lower(stateprovince), ' '), '') AS stateprovince, nullif(trim(lower(country), ' '), '') AS country
    FROM stage_customer
), keyed AS (
    SELECT DISTINCT customer_id, 'email ' || email AS shared FROM cleaned WHERE email IS NOT NULL
    UNION
    SELECT DISTINCT customer_id, 'person ' || concat_ws(chr(1), firstname, lastname, address, city, postal_code, stateprovince, country)
    FROM cleaned WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL
        AND postal_code IS NOT NULL AND stateprovince IS NOT NULL AND country IS NOT NULL
), linked AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM keyed a JOIN keyed b ON a.shared = b.shared
), reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM stage_customer
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN linked l ON r.other = l.one
)
SELECT customer_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY customer_id
