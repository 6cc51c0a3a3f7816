-- uses: entry_states
SELECT DISTINCT ON (id) * EXCLUDE (extract_date) FROM entry_states ORDER BY id, extract_date DESC
