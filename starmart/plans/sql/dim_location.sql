-- Location dimension: distinct valid five-part addresses of all parties, numbered in address order.
WITH candidates AS (
    SELECT address, city, postal_code AS postalcode, stateprovince AS state_province, country FROM stage_customer
    UNION ALL
    SELECT address, city, postal_code, stateprovince, country FROM stage_store
    UNION ALL
    SELECT address, city, postal_code, stateprovince, country FROM stage_reseller
), members AS (
    SELECT DISTINCT * FROM candidates
    WHERE address IS NOT NULL AND city IS NOT NULL AND postalcode IS NOT NULL
      AND state_province IS NOT NULL AND country IS NOT NULL
      AND length(address) <= 255 AND length(city) <= 255
      AND length(state_province) <= 255 AND length(country) <= 255
)
SELECT row_number() OVER (ORDER BY address, city, postalcode, state_province, country) AS dimlocationid, *
FROM members
UNION ALL
SELECT -1, 'Unknown', 'Unknown', -1, 'Unknown', 'Unknown'
