SELECT l.sales_profits, t.target_year, t.store_name, t.target_amount
FROM yearly_seller_targets t
JOIN store_list_profit l ON t.target_year = l.target_year AND t.store_name = l.store_name
