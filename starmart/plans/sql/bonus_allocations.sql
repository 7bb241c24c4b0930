SELECT store_name, percentage, total_performance, share, bonus FROM bonus_allocations_by_year WHERE year = 2013
