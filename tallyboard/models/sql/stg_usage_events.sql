SELECT id AS usage_event_id, user_id, feature,
       timezone('UTC', created_at::TIMESTAMPTZ) AS created_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM usage_events
