-- uses: stg_support_requests
SELECT DISTINCT support_request_id, request_type
FROM stg_support_requests
WHERE created_at IS NULL OR created_at >= '2024-04-01'
