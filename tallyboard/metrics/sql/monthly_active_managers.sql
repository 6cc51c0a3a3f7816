-- uses: dim_managers
SELECT date_trunc('month', signup_date)::DATE AS metric_time,
       count(*) FILTER (is_activated) AS active_managers
FROM dim_managers
GROUP BY metric_time
