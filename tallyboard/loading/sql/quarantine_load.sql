WITH kept_users AS (
    SELECT id FROM users WHERE role IS NULL OR role IN ('manager', 'reportee')
), faults AS (
    SELECT 'users' AS table_name, id, if(role NOT IN ('manager', 'reportee'), 'bad_value', NULL) AS fault FROM users
    UNION ALL SELECT 'boards', id, NULL FROM boards
    UNION ALL SELECT 'usage_events', id, NULL FROM usage_events
    UNION ALL SELECT 'support_requests', id, NULL FROM support_requests
    UNION ALL
    SELECT 'announcement_reactions', id, if(reaction NOT IN ('thumbs_up', 'heart', 'tada', 'eyes'), 'bad_value', NULL)
    FROM announcement_reactions
    UNION ALL
    SELECT 'memberships', id,
           CASE WHEN boardId IS NULL OR userId IS NULL THEN 'null_reference'
                WHEN boardId NOT IN (SELECT id FROM boards) OR userId NOT IN (SELECT id FROM kept_users) THEN 'orphan'
           END
    FROM memberships
    UNION ALL
    SELECT 'entries', id,
           CASE WHEN boardId IS NULL THEN 'null_reference'
                WHEN boardId NOT IN (SELECT id FROM boards) THEN 'orphan'
                WHEN visibility NOT IN ('shared', 'manager_private') THEN 'bad_value'
           END
    FROM entries
    UNION ALL
    SELECT 'announcements', id,
           CASE WHEN boardId IS NULL THEN 'null_reference' WHEN boardId NOT IN (SELECT id FROM boards) THEN 'orphan' END
    FROM announcements
    UNION ALL
    SELECT 'subscriptions', id,
           CASE WHEN user_id IS NULL THEN 'null_reference'
                WHEN user_id NOT IN (SELECT id FROM kept_users) THEN 'orphan'
                WHEN plan NOT IN ('free', 'pro', 'pro_plus')
                  OR status NOT IN ('active', 'canceled', 'past_due', 'expired', 'complimentary') THEN 'bad_value'
           END
    FROM subscriptions
)
SELECT table_name, id, ifnull(fault, 'repeated_row') AS reason, count(*) - (fault IS NULL)::INT AS rows_quarantined
FROM faults
GROUP BY table_name, id, fault
HAVING rows_quarantined > 0
