-- uses: dim_managers
SELECT date_trunc('month', signup_date)::DATE AS metric_time,
       count(*) FILTER (is_paying) AS paying_managers
FROM dim_managers
GROUP BY metric_time
