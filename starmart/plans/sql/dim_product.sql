-- Product dimension: products with type, category and unit profit measures.
WITH src AS (
    SELECT p.product_id AS productid, p.product_type AS producttypeid, t.product_category_id AS productcategoryid,
           p.product AS productname, t.product_type AS producttype, k.product_category AS productcategory,
           p.price AS productretailprice, p.wholesale_price AS productwholesaleprice, p.cost AS productcost,
           p.price - p.cost AS productretailprofit,
           p.wholesale_price - p.cost AS productwholesaleunitprofit,
           CASE WHEN p.price <> 0 THEN (p.price - p.cost) / p.price * 100 END AS productprofitmarginunitpercent
    FROM stage_product p
    JOIN stage_product_type t ON p.product_type = t.product_type_id
    JOIN stage_product_category k ON t.product_category_id = k.product_category_id
)
SELECT row_number() OVER (ORDER BY productid NULLS FIRST, producttypeid NULLS FIRST, productcategoryid NULLS FIRST,
                                   productname NULLS FIRST, producttype NULLS FIRST, productcategory NULLS FIRST,
                                   productretailprice NULLS FIRST, productwholesaleprice NULLS FIRST,
                                   productcost NULLS FIRST) AS dimproductid,
       *
FROM src
UNION ALL
SELECT -1, -1, -1, -1, 'Unknown', 'Unknown', 'Unknown', -1, -1, -1, -1, -1, -1
