SELECT b.id AS board_id,
       count(DISTINCT e.id) FILTER (status = 'draft') AS draft,
       count(DISTINCT e.id) FILTER (status = 'pending_approval') AS pending_approval,
       count(DISTINCT e.id) FILTER (status = 'published') AS published
FROM boards b LEFT JOIN entries e ON e.boardId = b.id
GROUP BY b.id
