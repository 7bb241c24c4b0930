SELECT * FROM fact_srcsalestarget
