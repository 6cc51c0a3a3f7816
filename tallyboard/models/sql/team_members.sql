SELECT DISTINCT b.id AS board_id, m.userId AS user_id, b.managerId AS manager_id
FROM boards b JOIN memberships m ON m.boardId = b.id AND m.userId <> b.managerId
