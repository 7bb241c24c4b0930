SELECT * FROM fact_salesactual
