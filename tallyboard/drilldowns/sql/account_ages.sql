-- uses: stg_users
SELECT DISTINCT user_id, (DATE '2024-06-30' - created_at::DATE)::INT AS age_days, _loaded_at FROM stg_users
