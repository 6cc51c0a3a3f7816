-- uses: monthly_team_entries, monthly_total_managers
SELECT coalesce(e.metric_time, m.metric_time) AS metric_time, team_entries / total_managers AS entries_per_manager
FROM monthly_team_entries e
FULL JOIN monthly_total_managers m ON e.metric_time IS NOT DISTINCT FROM m.metric_time
