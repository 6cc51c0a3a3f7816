SELECT DISTINCT id, boardId, employeeId, entryDate, status FROM entries ORDER BY id LIMIT 1000 OFFSET 200
