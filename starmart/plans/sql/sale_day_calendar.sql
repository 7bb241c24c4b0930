-- Calendar rows of the 2013-2014 days that hold at least one parsed header sale date.
SELECT * FROM dim_date
WHERE date IN (SELECT sale_date FROM sale_dates WHERE sale_date BETWEEN DATE '2013-01-01' AND DATE '2014-12-31')
