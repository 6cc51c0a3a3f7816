-- uses: fct_entries
SELECT manager_id, count(*) FILTER (status = 'published') > 0 AS is_activated
FROM fct_entries
WHERE manager_id IS NOT NULL AND NOT is_self_entry
GROUP BY manager_id
