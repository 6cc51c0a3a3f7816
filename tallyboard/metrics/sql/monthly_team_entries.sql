-- uses: fct_entries
SELECT date_trunc('month', entry_date)::DATE AS metric_time,
       count(*) FILTER (NOT is_self_entry) AS team_entries
FROM fct_entries
GROUP BY metric_time
