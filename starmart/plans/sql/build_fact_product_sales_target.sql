SELECT * FROM fact_productsalestarget
