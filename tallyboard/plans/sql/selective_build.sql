-- uses: dim_managers, updated_entries
SELECT m.manager_id, m.entry_count AS dim_entry_count,
       count(DISTINCT e.id) AS fact_entry_count,
       count(DISTINCT e.id) FILTER (e.status = 'published') AS fact_published_count
FROM dim_managers m
LEFT JOIN boards b ON b.managerId = m.manager_id
LEFT JOIN updated_entries e ON e.boardId = b.id AND e.employeeId IS DISTINCT FROM m.manager_id
GROUP BY ALL
