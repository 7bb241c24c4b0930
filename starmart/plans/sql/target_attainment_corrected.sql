SELECT s.target_year, s.store_name, l.sales_profits, s.target_amount,
       CASE WHEN s.target_amount <> 0 THEN l.sales_profits / s.target_amount END * 100 AS percentage
FROM yearly_seller_targets_summed s
JOIN store_list_profit l ON s.target_year = l.target_year AND s.store_name = l.store_name
