SELECT DISTINCT e.id AS entry_id, e.boardId AS board_id FROM entries e ANTI JOIN boards b ON b.id = e.boardId
