-- uses: fct_entries
SELECT date_trunc('month', entry_date)::DATE AS metric_time,
       count(*) FILTER (NOT is_self_entry AND status = 'published') AS published_entries
FROM fct_entries
GROUP BY metric_time
