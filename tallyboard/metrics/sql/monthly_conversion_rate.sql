-- uses: dim_managers
SELECT date_trunc('month', signup_date)::DATE AS metric_time,
       avg(is_paying::INT) AS conversion_rate
FROM dim_managers
GROUP BY metric_time
