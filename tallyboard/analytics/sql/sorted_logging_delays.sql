-- uses: stg_entries
SELECT category, list_sort(list((epoch_us(created_at) - epoch_us(entry_date::TIMESTAMP)) / 3600000000)) AS hours
FROM (SELECT DISTINCT entry_id, category, entry_date, created_at FROM stg_entries)
WHERE entry_date IS NOT NULL AND created_at IS NOT NULL
GROUP BY category
