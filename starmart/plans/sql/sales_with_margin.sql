SELECT p.productprofitmarginunitpercent AS margin_percent, f.*
FROM fact_salesactual f
JOIN dim_store s ON f.dimstoreid = s.dimstoreid
LEFT JOIN dim_product p ON f.dimproductid = p.dimproductid
WHERE s.storename IN ('Store Number 10', 'Store Number 21')
