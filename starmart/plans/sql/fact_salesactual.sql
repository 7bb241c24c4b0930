-- Sales fact: one row per line and header with equal id, keys resolved by left joins (-1 on a miss).
WITH heads AS (
    SELECT h.sales_header, h.channel_id, h.store_id, h.customer_id, h.reseller_id,
           CASE WHEN d.sale_date BETWEEN DATE '2013-01-01' AND DATE '2014-12-31'
                THEN CAST(strftime(d.sale_date, '%Y%m%d') AS INTEGER) ELSE -1 END AS dimsaledateid
    FROM stage_sales_header h,
         LATERAL (SELECT CASE WHEN regexp_full_match(h.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
                      try_cast(printf('%04d-%02d-%02d',
                               CASE WHEN try_cast(split_part(h.date, '/', 3) AS INTEGER) >= 70
                                    THEN 1900 + try_cast(split_part(h.date, '/', 3) AS INTEGER)
                                    ELSE 2000 + try_cast(split_part(h.date, '/', 3) AS INTEGER) END,
                               try_cast(split_part(h.date, '/', 1) AS INTEGER),
                               try_cast(split_part(h.date, '/', 2) AS INTEGER)) AS DATE)
                  END AS sale_date) d
), resolved AS (
    SELECT hd.sales_header,
           coalesce(s.dimstoreid, -1) AS dimstoreid,
           coalesce(r.dimresellerid, -1) AS dimresellerid,
           coalesce(c.dimcustomerid, -1) AS dimcustomerid,
           coalesce(ch.dimchannelid, -1) AS dimchannelid,
           hd.dimsaledateid,
           coalesce(s.dimlocationid, r.dimlocationid, c.dimlocationid, -1) AS dimlocationid
    FROM heads hd
    LEFT JOIN dim_store s ON hd.store_id = s.sourcestoreid AND s.dimstoreid <> -1
    LEFT JOIN dim_reseller r ON hd.reseller_id = r.resellerid AND r.dimresellerid <> -1
    LEFT JOIN dim_customer c ON hd.customer_id = c.customerid AND c.dimcustomerid <> -1
    LEFT JOIN dim_channel ch ON hd.channel_id = ch.channelid AND ch.dimchannelid <> -1
)
SELECT coalesce(p.dimproductid, -1) AS dimproductid, h.dimstoreid, h.dimresellerid, h.dimcustomerid,
       h.dimchannelid, h.dimsaledateid, h.dimlocationid,
       l.sales_header AS salesheaderid, l.sales_detail_id AS salesdetailid,
       CAST(round(l.sales_amount) AS BIGINT) AS salesamount,
       l.sales_quantity AS salesquantity,
       CASE WHEN l.sales_quantity <> 0 THEN l.sales_amount / l.sales_quantity END AS saleunitprice,
       p.productcost * l.sales_quantity AS saleextendedcost,
       l.sales_amount - p.productcost * l.sales_quantity AS saletotalprofit
FROM stage_sales_detail l
JOIN resolved h ON l.sales_header = h.sales_header
LEFT JOIN dim_product p ON l.product_id = p.productid AND p.dimproductid <> -1
