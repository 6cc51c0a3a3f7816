-- uses: dim_managers
SELECT date_trunc('month', signup_date)::DATE AS metric_time,
       count(DISTINCT manager_id) AS total_managers
FROM dim_managers
GROUP BY metric_time
