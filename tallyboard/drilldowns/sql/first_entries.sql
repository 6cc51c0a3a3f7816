-- uses: int_entries_enriched
SELECT employee_id, entry_id, entry_date FROM int_entries_enriched WHERE is_first_entry
