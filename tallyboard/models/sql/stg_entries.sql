SELECT id AS entry_id, boardId AS board_id, employeeId AS employee_id,
       createdByUserId AS created_by_user_id, visibility, category, title, description,
       entryDate::DATE AS entry_date, status, certificationUrl AS certification_url,
       goalTag AS goal_tag, managerNote AS manager_note,
       timezone('UTC', createdAt::TIMESTAMPTZ) AS created_at,
       timezone('UTC', updatedAt::TIMESTAMPTZ) AS updated_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM entries
