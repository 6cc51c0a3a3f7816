-- uses: typed_entry_states
WITH updated AS (
    SELECT DISTINCT ON (entry_id) * FROM typed_entry_states ORDER BY entry_id, extract_date DESC
), firsts AS (
    SELECT DISTINCT ON (employee_id) entry_id FROM updated WHERE status = 'published'
    ORDER BY employee_id, entry_date NULLS LAST, created_at NULLS LAST, entry_id
)
SELECT entry_id, board_id, employee_id, b.managerId AS manager_id, category, status, visibility,
       (employee_id = b.managerId) IS TRUE AS is_self_entry,
       entry_id IN (SELECT entry_id FROM firsts) AS is_first_entry, entry_date
FROM updated LEFT JOIN (SELECT DISTINCT id, managerId FROM boards) b ON b.id = board_id
