-- uses: typed_entry_states
SELECT DISTINCT ON (entry_id) * EXCLUDE (extract_date)
FROM typed_entry_states ORDER BY entry_id, updated_at DESC NULLS LAST, extract_date DESC
