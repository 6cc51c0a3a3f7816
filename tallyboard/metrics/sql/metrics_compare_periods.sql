-- uses: fct_entries
WITH monthly AS (
    SELECT manager_id, date_trunc('month', entry_date)::DATE AS month_start, count(*) AS logged
    FROM fct_entries WHERE NOT is_self_entry AND manager_id IS NOT NULL AND entry_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.manager_id, t.month_start, t.logged AS team_entries,
       ifnull(m.logged, 0) AS previous_month, ifnull(y.logged, 0) AS previous_year,
       (t.logged - m.logged) / m.logged AS month_change, (t.logged - y.logged) / y.logged AS year_change
FROM monthly t
LEFT JOIN monthly m ON m.manager_id = t.manager_id AND m.month_start = t.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.manager_id = t.manager_id AND y.month_start = t.month_start - INTERVAL 1 YEAR
