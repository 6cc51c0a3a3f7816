-- uses: stg_usage_events
SELECT DISTINCT * EXCLUDE (_loaded_at), created_at::DATE AS event_date FROM stg_usage_events
