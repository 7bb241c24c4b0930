SELECT store_name, year, dayname(strptime(CAST(dimsaledateid AS VARCHAR), '%Y%m%d')) AS day_name,
       CAST(sum(salesquantity) AS BIGINT) AS total_quantity, CAST(sum(salesamount) AS BIGINT) AS total_amount,
       count(DISTINCT dimsaledateid) AS sale_days,
       CAST(sum(salesquantity) AS DOUBLE) / count(DISTINCT dimsaledateid) AS quantity_per_day
FROM known_store_sales
GROUP BY 1, 2, 3
