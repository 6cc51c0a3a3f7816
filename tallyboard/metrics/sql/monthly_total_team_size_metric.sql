-- uses: dim_managers
SELECT date_trunc('month', signup_date)::DATE AS metric_time,
       sum(team_size)::BIGINT AS total_team_size_metric
FROM dim_managers
GROUP BY metric_time
