-- uses: int_entries_enriched
SELECT entry_id, employee_id, status, entry_date, created_at, is_first_entry FROM int_entries_enriched
