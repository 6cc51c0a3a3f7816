-- uses: time_spine, dim_managers
SELECT grain, period_start, current_plan, value_date,
       count(*) FILTER (signup_date BETWEEN period_start AND value_date) AS new_managers,
       count(*) FILTER (signup_date BETWEEN date_trunc('month', value_date) AND value_date) AS new_managers_mtd
FROM (
    SELECT grain, if(grain = 'week', date_trunc('week', date_day), date_trunc('month', date_day))::DATE AS period_start,
           max(date_day) AS value_date
    FROM time_spine, (VALUES ('week'), ('month')) grains(grain)
    WHERE date_day BETWEEN '2022-10-15' AND '2024-06-26'
    GROUP BY 1, 2
), dim_managers
WHERE signup_date IS NOT NULL
GROUP BY grain, period_start, current_plan, value_date
