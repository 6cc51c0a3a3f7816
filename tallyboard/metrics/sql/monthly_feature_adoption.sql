-- uses: fct_entries
SELECT date_trunc('month', entry_date)::DATE AS metric_time,
       count(*) FILTER (is_first_entry) AS feature_adoption
FROM fct_entries
GROUP BY metric_time
