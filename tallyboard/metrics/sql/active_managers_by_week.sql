-- uses: dim_managers
SELECT date_trunc('week', signup_date)::DATE AS week_start, count(*) AS total_managers,
       count(*) FILTER (is_activated) AS active_managers,
       count(*) FILTER (is_paying) AS paying_managers,
       avg(is_paying::INT) AS conversion_rate
FROM dim_managers
GROUP BY week_start
