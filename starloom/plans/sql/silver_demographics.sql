SELECT customer_number AS cid, birthdate AS bdate, gender AS gen FROM demographic_records
