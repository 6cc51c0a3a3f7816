SELECT b.id AS board_id, count(DISTINCT m.id) AS memberships, count(DISTINCT m.userId) AS people
FROM boards b LEFT JOIN memberships m ON m.boardId = b.id AND m.userId IS NOT NULL
GROUP BY b.id
