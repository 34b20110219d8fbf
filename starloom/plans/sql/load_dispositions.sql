SELECT 1 AS action_no, 'written' AS outcome, count(*) AS row_count, count(DISTINCT cst_id) AS id_count
FROM crm_cust_info
UNION ALL SELECT 2, 'refused', count(*), count(DISTINCT cst_id) FROM crm_cust_info HAVING count(*) > 0
UNION ALL SELECT 2, 'written', count(*), count(DISTINCT cst_id) FROM crm_cust_delta
          HAVING NOT EXISTS (FROM crm_cust_info)
UNION ALL SELECT 3, 'reset', 0, 0
UNION ALL SELECT 4, 'written', count(*), count(DISTINCT cst_id) FROM crm_cust_delta
UNION ALL SELECT 5, 'written', count(*), count(DISTINCT cst_id) FROM crm_cust_info
