SELECT file_path, line_no, cells[1] AS cid, cells[2] AS cntry
FROM judged_records
WHERE feed = 'erp_loc_a101' AND fault IS NULL
