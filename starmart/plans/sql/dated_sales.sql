-- Sales fact rows whose sale date is in the calendar, with their year.
SELECT *, CAST(dimsaledateid // 10000 AS INTEGER) AS year FROM fact_salesactual WHERE dimsaledateid <> -1
