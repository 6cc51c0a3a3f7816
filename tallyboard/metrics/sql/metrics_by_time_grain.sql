-- uses: fct_entries
SELECT grain, date_trunc(grain, entry_date)::DATE AS period_start, count(*) AS total_entry_count,
       count(*) FILTER (NOT is_self_entry) AS team_entries,
       count(*) FILTER (NOT is_self_entry AND status = 'published') AS published_entries,
       count(*) FILTER (is_first_entry) AS feature_adoption
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM fct_entries)
GROUP BY grain, period_start
