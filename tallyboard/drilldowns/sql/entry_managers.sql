-- uses: int_entries_enriched
SELECT entry_id, board_id, manager_id, is_self_entry FROM int_entries_enriched
