SELECT id AS reaction_id, announcementId AS announcement_id, userId AS user_id, reaction,
       timezone('UTC', createdAt::TIMESTAMPTZ) AS created_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM announcement_reactions
