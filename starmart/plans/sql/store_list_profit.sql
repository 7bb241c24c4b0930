-- Units sold per reported store and year times the list profit of every product member with the sold name.
SELECT y.year AS target_year, y.store_name,
       CAST(sum(CAST(y.yearly_quantity * p.productretailprofit AS DECIMAL(38, 6))) AS DOUBLE) AS sales_profits
FROM yearly_sales y JOIN dim_product p ON y.product_name = p.productname
GROUP BY y.year, y.store_name
