SELECT customer_number AS cid, country AS cntry FROM location_records
