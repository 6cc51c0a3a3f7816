-- uses: stg_usage_events
SELECT created_at::DATE AS event_date, feature, count(DISTINCT usage_event_id) AS event_count,
       count(DISTINCT user_id) AS user_count
FROM stg_usage_events WHERE created_at IS NOT NULL GROUP BY ALL
