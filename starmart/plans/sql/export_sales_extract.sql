SELECT CASE WHEN f.dimsaledateid > 0 THEN CAST(strptime(CAST(f.dimsaledateid AS VARCHAR), '%Y%m%d') AS DATE) END AS sale_date,
       p.productname AS product_name, p.productcategory AS product_category, s.storename AS store_name,
       r.resellername AS reseller_name, c.customerid AS customer_id, ch.channelname AS channel_name,
       ch.channelcategory AS channel_category, l.city, l.state_province, l.country,
       f.salesheaderid AS sales_header, f.salesdetailid AS sales_detail_id, f.salesamount AS sales_amount,
       f.salesquantity AS sales_quantity, f.saletotalprofit AS total_profit
FROM fact_salesactual f
JOIN dim_product p USING (dimproductid) JOIN dim_store s USING (dimstoreid) JOIN dim_reseller r USING (dimresellerid)
JOIN dim_customer c USING (dimcustomerid) JOIN dim_channel ch USING (dimchannelid)
JOIN dim_location l ON f.dimlocationid = l.dimlocationid
