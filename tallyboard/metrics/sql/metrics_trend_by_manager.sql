-- uses: manager_accounts, fct_entries
WITH weekly AS (
    SELECT w.manager_id, week, DATE '2024-04-01' + 7 * week AS monday, count(entry_id) AS logged
    FROM (SELECT manager_id, unnest(range(13))::INT AS week FROM manager_accounts) w
    LEFT JOIN (SELECT * FROM fct_entries WHERE NOT is_self_entry) e
        ON e.manager_id = w.manager_id AND date_trunc('week', entry_date) = DATE '2024-04-01' + 7 * week
    GROUP BY ALL
)
SELECT manager_id, sum(logged)::BIGINT AS team_entries, count(*) FILTER (logged > 0) AS active_weeks,
       sum((week - 6) * logged) / 182 AS slope,
       ['falling', 'flat', 'rising'][2 + sign(sum((week - 6) * logged))] AS direction,
       first(monday ORDER BY logged DESC, week) FILTER (logged > 0) AS peak_week
FROM weekly
GROUP BY manager_id
