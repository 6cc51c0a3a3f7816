-- uses: dim_managers
SELECT date_trunc('month', signup_date)::DATE AS metric_time,
       avg(team_size) AS avg_team_size
FROM dim_managers
GROUP BY metric_time
