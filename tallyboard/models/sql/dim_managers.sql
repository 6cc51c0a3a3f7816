-- uses: manager_accounts, team_members, fct_entries, int_subscriptions_current
SELECT m.manager_id, m.email, m.signup_date,
       ifnull(s.current_plan, 'free') AS current_plan,
       s.is_paying IS TRUE AS is_paying,
       (SELECT count(*) FROM team_members t WHERE t.manager_id = m.manager_id) AS team_size,
       ifnull(e.published, 0) > 0 AS is_activated,
       e.latest AS last_entry_at,
       ifnull(e.logged, 0) AS entry_count
FROM manager_accounts m
LEFT JOIN int_subscriptions_current s ON s.user_id = m.manager_id
LEFT JOIN (
    SELECT manager_id, count(*) AS logged, max(entry_date) AS latest,
           count(*) FILTER (status = 'published') AS published
    FROM fct_entries WHERE NOT is_self_entry GROUP BY manager_id
) e ON e.manager_id = m.manager_id
