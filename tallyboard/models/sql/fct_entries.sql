-- uses: int_entries_enriched
SELECT entry_id, board_id, employee_id, manager_id, category, status, visibility, is_self_entry,
       is_first_entry, entry_date
FROM int_entries_enriched
