-- Address versions of each customer and the clean sales made at each.
WITH stated AS (
    SELECT customer_id, CAST(created_date[1:10] AS DATE) AS effective_date, address, city, postal_code, stateprovince, country,
           row_number() OVER (PARTITION BY customer_id, created_date[1:10]
                              ORDER BY created_date DESC, address DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST,
                                       stateprovince DESC NULLS LAST, country DESC NULLS LAST) AS place
    FROM stage_customer
), compared AS (
    SELECT *, {'a': address, 'b': city, 'c': postal_code, 'd': stateprovince, 'e': country} AS whole,
           lag(whole) OVER (PARTITION BY customer_id ORDER BY effective_date) AS before,
           row_number() OVER (PARTITION BY customer_id ORDER BY effective_date) AS nth
    FROM stated WHERE place = 1
), versions AS (
    SELECT *, row_number() OVER w AS version, lead(effective_date) OVER w AS following
    FROM compared WHERE nth = 1 OR whole IS DISTINCT FROM before
    WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)
), dates AS (
    SELECT raw_date, any_value(sale_date) AS day FROM sale_dates GROUP BY raw_date
), sold AS (
    SELECT l.customer_id, l.sales_header, l.amount, coalesce(
        (SELECT max(v.version) FROM versions v WHERE v.customer_id = l.customer_id AND v.effective_date <= d.day), 1) AS version
    FROM clean_lines l LEFT JOIN dates d ON l.raw_date = d.raw_date
), sums AS (
    SELECT customer_id, version, count(DISTINCT sales_header) AS purchases, sum(amount) AS amount FROM sold GROUP BY ALL
)
SELECT v.customer_id, CAST(v.version AS INTEGER) AS version, v.address, v.city, v.postal_code, v.stateprovince, v.country, v.effective_date,
       coalesce(v.following, DATE '9999-12-31') AS expiration_date, CASE WHEN v.following IS NULL THEN 'Y' ELSE 'N' END AS current_row_ind,
       coalesce(s.purchases, 0) AS purchases, CAST(coalesce(s.amount, 0) AS BIGINT) AS total_amount
FROM versions v LEFT JOIN sums s ON v.customer_id = s.customer_id AND v.version = s.version
