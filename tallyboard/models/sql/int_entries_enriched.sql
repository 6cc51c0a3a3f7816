-- uses: stg_entries
SELECT e.entry_id, e.board_id, e.employee_id, e.created_by_user_id, b.managerId AS manager_id,
       e.category, e.status, e.visibility, e.entry_date, e.created_at,
       (e.employee_id = b.managerId) IS TRUE AS is_self_entry,
       (e.status = 'published') IS TRUE AND 1 = row_number() OVER (
           PARTITION BY e.employee_id, e.status
           ORDER BY e.entry_date NULLS LAST, e.created_at NULLS LAST, e.entry_id
       ) AS is_first_entry
FROM (SELECT DISTINCT * FROM stg_entries) e
LEFT JOIN (SELECT DISTINCT id, managerId FROM boards) b ON b.id = e.board_id
