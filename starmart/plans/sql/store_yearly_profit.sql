SELECT store_number, store_name, year, CAST(sum(salesamount) AS BIGINT) AS total_amount,
       CAST(sum(CAST(saleextendedcost AS DECIMAL(38, 6))) AS DOUBLE) AS total_cost,
       CAST(sum(CAST(saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit,
       CASE WHEN sum(salesamount) <> 0
            THEN CAST(sum(CAST(saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) / CAST(sum(salesamount) AS DOUBLE) * 100
       END AS profit_percent
FROM known_store_sales
GROUP BY store_number, store_name, year
