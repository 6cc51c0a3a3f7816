-- uses: fct_entries
SELECT category, status, count(DISTINCT entry_id) AS total_entry_count,
       count(*) FILTER (NOT is_self_entry) AS team_entries,
       count(*) FILTER (NOT is_self_entry AND status = 'published') AS published_entries,
       count(*) FILTER (is_first_entry) AS feature_adoption
FROM fct_entries
GROUP BY category, status
