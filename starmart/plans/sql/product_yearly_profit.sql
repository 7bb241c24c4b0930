SELECT p.productid AS product_id, p.productname AS product_name, p.productcategory AS product_category, f.year,
       CAST(sum(f.salesquantity) AS BIGINT) AS total_quantity, CAST(sum(f.salesamount) AS BIGINT) AS total_amount,
       CAST(sum(CAST(f.saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit
FROM dated_sales f JOIN dim_product p ON f.dimproductid = p.dimproductid
GROUP BY 1, 2, 3, 4
