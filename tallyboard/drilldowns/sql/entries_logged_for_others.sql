-- uses: stg_entries
SELECT DISTINCT entry_id, created_by_user_id, employee_id
FROM stg_entries
WHERE created_by_user_id IS NOT NULL AND created_by_user_id IS DISTINCT FROM employee_id
