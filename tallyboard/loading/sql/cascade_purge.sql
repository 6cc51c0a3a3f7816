-- uses: source_rows
WITH demo_users AS (
    SELECT id, role FROM users WHERE starts_with(email, 'seed.') AND ends_with(email, '@example.com')
), demo_boards AS (
    SELECT id FROM boards WHERE managerId IN (SELECT id FROM demo_users WHERE role = 'manager')
), judged AS (
    SELECT table_name, id,
           CASE WHEN table_name = 'users' THEN id IN (SELECT id FROM demo_users)
                WHEN table_name = 'boards' THEN id IN (SELECT id FROM demo_boards)
                WHEN table_name IN ('entries', 'memberships', 'announcements')
                    THEN (cells ->> 'boardId') IN (SELECT id FROM demo_boards)
                WHEN table_name IN ('subscriptions', 'usage_events')
                    THEN (cells ->> 'user_id') IN (SELECT id FROM demo_users)
                WHEN table_name = 'support_requests' THEN (cells ->> 'userId') IN (SELECT id FROM demo_users)
           END IS TRUE AS goes
    FROM source_rows
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (NOT goes) AS rows_after,
       count(DISTINCT id) FILTER (goes) AS ids_deleted
FROM judged
GROUP BY table_name
