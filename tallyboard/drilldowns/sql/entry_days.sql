-- uses: stg_entries
SELECT DISTINCT entry_id, entry_date, created_at::DATE AS logged_on FROM stg_entries
