SELECT id, cat, subcat, needs_maintenance AS maintenance FROM category_records
