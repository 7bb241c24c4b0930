-- Totals of the sales fact for every subset of year, store, channel and category.
WITH named AS (
    SELECT CASE WHEN f.dimsaledateid > 0 THEN CAST(f.dimsaledateid // 10000 AS INTEGER) END AS year, s.storename AS store_name,
           c.channelname AS channel_name, p.productcategory AS product_category, f.salesheaderid, f.salesquantity, f.salesamount,
           f.saletotalprofit, CASE WHEN u.dimcustomerid <> -1 THEN u.customerid END AS customer
    FROM fact_salesactual f JOIN dim_store s USING (dimstoreid) JOIN dim_channel c USING (dimchannelid)
    JOIN dim_product p USING (dimproductid) JOIN dim_customer u USING (dimcustomerid)
)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(store_name) = 0 THEN 'store_name' END,
                 CASE WHEN grouping(channel_name) = 0 THEN 'channel_name' END,
                 CASE WHEN grouping(product_category) = 0 THEN 'product_category' END) AS grouped_by,
       year, store_name, channel_name, product_category, count(*) AS lines, count(DISTINCT salesheaderid) AS transactions,
       count(DISTINCT customer) AS customers, CAST(sum(salesquantity) AS BIGINT) AS total_quantity,
       CAST(sum(salesamount) AS BIGINT) AS total_amount, CAST(sum(CAST(saletotalprofit AS DECIMAL(38, 6))) AS DOUBLE) AS total_profit
FROM named GROUP BY CUBE (year, store_name, channel_name, product_category)
