WITH earlier AS (
    FROM (SELECT cst_id, COLUMNS(* EXCLUDE cst_id)::VARCHAR FROM silver_customers)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE cst_id)))),
later AS (
    FROM (SELECT cst_id, COLUMNS(* EXCLUDE (cst_id, merge_action))::VARCHAR FROM merge_customers)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE cst_id))))
SELECT cst_id, column_name, if(earlier.cst_id IS NULL, 'insert', 'update') AS change_type, old_value, new_value
FROM later LEFT JOIN earlier USING (cst_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
