-- uses: stg_entries, stg_usage_events, stg_announcement_reactions
SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, count(*) AS actions,
       count(DISTINCT user_id) AS active_users
FROM (
    SELECT *, unnest(['day', 'week', 'month']) AS grain
    FROM (
        SELECT 'entry' AS kind, entry_id AS id, created_by_user_id AS user_id, created_at FROM stg_entries
        UNION SELECT 'use', usage_event_id, user_id, created_at FROM stg_usage_events
        UNION SELECT 'reaction', reaction_id, user_id, created_at FROM stg_announcement_reactions
    )
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY grain, period_start
