-- uses: monthly_published_entries, monthly_total_managers
SELECT coalesce(e.metric_time, m.metric_time) AS metric_time, published_entries / total_managers AS team_adoption_rate
FROM monthly_published_entries e
FULL JOIN monthly_total_managers m ON e.metric_time IS NOT DISTINCT FROM m.metric_time
