-- uses: time_spine, manager_accounts
SELECT date_day, count(*) FILTER (signup_date = date_day) AS new_managers, count(manager_id) AS new_managers_mtd
FROM time_spine LEFT JOIN manager_accounts ON signup_date BETWEEN date_trunc('month', date_day) AND date_day
WHERE date_day BETWEEN '2022-10-15' AND '2024-06-30'
GROUP BY date_day
