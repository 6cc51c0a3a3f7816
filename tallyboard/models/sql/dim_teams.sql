-- uses: stg_boards, team_members, int_subscriptions_current
SELECT DISTINCT b.board_id, b.manager_id, b.name AS team_name, b.created_at::DATE AS created_date,
       (SELECT count(*) FROM team_members t WHERE t.board_id = b.board_id) AS team_size,
       ifnull(s.current_plan, 'free') AS manager_plan
FROM stg_boards b LEFT JOIN int_subscriptions_current s ON s.user_id = b.manager_id
