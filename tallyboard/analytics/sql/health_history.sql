-- uses: manager_accounts, fct_entries
SELECT *, lag(health_status) OVER (PARTITION BY manager_id ORDER BY month_end) AS previous_status
FROM (
    SELECT m.manager_id, month_end, max(entry_date) AS last_entry_at,
           count(*) FILTER (entry_date >= month_end - 30) AS entries_30d,
           CASE WHEN month_end - max(entry_date) < 15 THEN 'healthy'
                WHEN month_end - max(entry_date) < 31 THEN 'at_risk'
                ELSE 'churning'
           END AS health_status
    FROM (
        SELECT manager_id,
               last_day(unnest(generate_series(date_trunc('month', signup_date), DATE '2024-06-01', INTERVAL 1 MONTH)))
                   AS month_end
        FROM manager_accounts
    ) m
    LEFT JOIN (SELECT * FROM fct_entries WHERE NOT is_self_entry) e
        ON e.manager_id = m.manager_id AND entry_date <= month_end
    GROUP BY m.manager_id, month_end
)
