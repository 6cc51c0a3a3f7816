-- uses: manager_accounts, int_entries_enriched
SELECT manager_id, count(*) FILTER (entry_date BETWEEN '2024-05-31' AND '2024-06-30') = 0 AS went_quiet
FROM int_entries_enriched JOIN manager_accounts USING (manager_id)
WHERE NOT is_self_entry
GROUP BY manager_id
HAVING count(*) FILTER (created_at < '2024-05-31' AND entry_date BETWEEN '2024-04-30' AND '2024-05-30') > 0
