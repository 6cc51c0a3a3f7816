-- uses: entry_states
SELECT id AS entry_id, boardId AS board_id, employeeId AS employee_id,
       createdByUserId AS created_by_user_id, visibility, category, title, description,
       try_cast(entryDate AS DATE) AS entry_date, status, certificationUrl AS certification_url,
       goalTag AS goal_tag, managerNote AS manager_note,
       timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) AS updated_at,
       extract_date
FROM entry_states
