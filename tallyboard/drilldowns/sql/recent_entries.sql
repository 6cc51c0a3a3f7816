-- uses: stg_entries
SELECT DISTINCT entry_id, board_id, employee_id, entry_date FROM stg_entries WHERE entry_date >= '2024-05-31'
