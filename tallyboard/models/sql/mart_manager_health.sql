-- uses: dim_managers, fct_entries
SELECT m.manager_id, m.last_entry_at,
       (SELECT count(*) FROM fct_entries e
        WHERE e.manager_id = m.manager_id AND NOT e.is_self_entry AND e.entry_date >= DATE '2024-05-31'
       ) AS entries_30d,
       m.team_size, m.current_plan,
       DATE '2024-06-30' - m.last_entry_at AS days_since_last_entry,
       CASE WHEN m.last_entry_at >= DATE '2024-06-16' THEN 'healthy'
            WHEN m.last_entry_at >= DATE '2024-05-31' THEN 'at_risk'
            ELSE 'churning'
       END AS health_status
FROM dim_managers m
