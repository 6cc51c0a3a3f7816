-- Every row of the nine source tables as JSON.
SELECT 'users' AS table_name, 1 AS load_order, id, to_json(r) AS cells FROM users r
UNION ALL SELECT 'boards', 2, id, to_json(r) FROM boards r
UNION ALL SELECT 'memberships', 3, id, to_json(r) FROM memberships r
UNION ALL SELECT 'entries', 4, id, to_json(r) FROM entries r
UNION ALL SELECT 'announcements', 5, id, to_json(r) FROM announcements r
UNION ALL SELECT 'announcement_reactions', 6, id, to_json(r) FROM announcement_reactions r
UNION ALL SELECT 'subscriptions', 7, id, to_json(r) FROM subscriptions r
UNION ALL SELECT 'usage_events', 8, id, to_json(r) FROM usage_events r
UNION ALL SELECT 'support_requests', 9, id, to_json(r) FROM support_requests r
