SELECT id AS board_id, managerId AS manager_id, name, description, inviteCode AS invite_code,
       timezone('UTC', inviteCodeExpiresAt::TIMESTAMPTZ) AS invite_code_expires_at,
       reviewDate AS review_date,
       timezone('UTC', createdAt::TIMESTAMPTZ) AS created_at,
       timezone('UTC', updatedAt::TIMESTAMPTZ) AS updated_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM boards
