-- uses: stg_usage_events
SELECT user_id, feature, date_trunc('quarter', created_at)::DATE AS quarter_start, count(*) AS used,
       min(created_at) AS first_used_at, max(created_at) AS last_used_at, greatest(count(*) - 5, 0) AS over_quota
FROM (SELECT DISTINCT * FROM stg_usage_events)
WHERE user_id IS NOT NULL AND feature IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
