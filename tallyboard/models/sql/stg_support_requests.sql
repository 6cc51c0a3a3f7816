SELECT id AS support_request_id, userId AS user_id, type AS request_type, message,
       timezone('UTC', createdAt::TIMESTAMPTZ) AS created_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM support_requests
