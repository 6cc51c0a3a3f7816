-- uses: fct_entries
SELECT manager_id, count(*) AS entry_count, max(entry_date) AS last_entry_at
FROM fct_entries
WHERE manager_id IS NOT NULL AND NOT is_self_entry
GROUP BY manager_id
