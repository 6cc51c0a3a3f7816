-- uses: fct_entries
SELECT date_trunc('month', entry_date)::DATE AS metric_time,
       count(DISTINCT entry_id) AS total_entry_count
FROM fct_entries
GROUP BY metric_time
