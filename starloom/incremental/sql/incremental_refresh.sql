SELECT * EXCLUDE (quantity, price, ship_date, due_date) FROM merged_star
