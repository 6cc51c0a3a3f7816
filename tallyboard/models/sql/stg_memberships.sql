SELECT id AS membership_id, boardId AS board_id, userId AS user_id,
       timezone('UTC', joinedAt::TIMESTAMPTZ) AS joined_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM memberships
