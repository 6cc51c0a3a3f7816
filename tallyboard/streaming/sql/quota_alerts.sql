-- uses: stg_usage_events
SELECT user_id, date_trunc('quarter', created_at)::DATE AS quarter_start, count(*) AS used,
       list(usage_event_id ORDER BY created_at, usage_event_id)[6] AS breach_event_id,
       list(created_at ORDER BY created_at)[6] AS breached_at
FROM (SELECT DISTINCT * FROM stg_usage_events)
WHERE feature = 'ai_summary' AND user_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY user_id, quarter_start HAVING used > 5
