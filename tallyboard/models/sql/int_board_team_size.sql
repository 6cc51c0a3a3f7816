-- uses: team_members
SELECT DISTINCT b.id AS board_id, b.managerId AS manager_id,
       (SELECT count(*) FROM team_members t WHERE t.board_id = b.id) AS team_size
FROM boards b
