-- uses: dim_managers, int_entries_enriched
SELECT date_trunc('month', signup_date)::DATE AS signup_month, count(*) AS signed_up,
       count(*) FILTER (stage >= 1) AS with_board, count(*) FILTER (stage >= 2) AS with_team,
       count(*) FILTER (stage >= 3) AS activated, count(*) FILTER (stage >= 4) AS paying,
       median(first_published_on - signup_date) FILTER (stage >= 3) AS median_days_to_activate
FROM (
    SELECT signup_date,
           CASE WHEN NOT EXISTS (SELECT 1 FROM boards WHERE managerId = m.manager_id) THEN 0
                WHEN team_size = 0 THEN 1 WHEN NOT is_activated THEN 2 WHEN NOT is_paying THEN 3 ELSE 4
           END AS stage,
           (SELECT min(created_at)::DATE FROM int_entries_enriched e
            WHERE e.manager_id = m.manager_id AND status = 'published' AND NOT is_self_entry) AS first_published_on
    FROM dim_managers m
)
GROUP BY signup_month
