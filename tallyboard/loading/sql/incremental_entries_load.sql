-- uses: typed_entry_states
-- A run's mark is the latest update in any earlier extract, since that row was itself taken.
SELECT DISTINCT ON (entry_id) * EXCLUDE (extract_date, mark)
FROM typed_entry_states
JOIN (
    SELECT extract_date,
           max(max(updated_at)) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM typed_entry_states GROUP BY extract_date
) USING (extract_date)
WHERE extract_date = DATE '0001-01-01' OR updated_at > ifnull(mark, TIMESTAMP '-infinity')
ORDER BY entry_id, extract_date DESC
