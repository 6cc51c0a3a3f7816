-- uses: int_board_team_size
SELECT manager_id, sum(team_size)::BIGINT AS team_size
FROM int_board_team_size WHERE manager_id IS NOT NULL GROUP BY manager_id
