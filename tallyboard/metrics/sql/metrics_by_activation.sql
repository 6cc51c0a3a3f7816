-- uses: dim_managers, fct_entries
SELECT coalesce(m.is_activated, e.is_activated) AS is_activated, total_managers, conversion_rate, team_entries,
       team_entries / total_managers AS entries_per_manager
FROM (
    SELECT is_activated, count(*) AS total_managers, avg(is_paying::INT) AS conversion_rate
    FROM dim_managers GROUP BY ALL
) m FULL JOIN (
    SELECT is_activated, count(*) FILTER (NOT is_self_entry) AS team_entries
    FROM fct_entries LEFT JOIN dim_managers USING (manager_id) GROUP BY ALL
) e ON e.is_activated IS NOT DISTINCT FROM m.is_activated
