-- uses: dim_managers
SELECT current_plan, is_activated, count(*) AS total_managers,
       count(*) FILTER (is_activated) AS active_managers,
       count(*) FILTER (is_paying) AS paying_managers,
       sum(team_size)::BIGINT AS total_team_size_metric,
       avg(team_size) AS avg_team_size,
       avg(is_paying::INT) AS conversion_rate
FROM dim_managers
GROUP BY current_plan, is_activated
