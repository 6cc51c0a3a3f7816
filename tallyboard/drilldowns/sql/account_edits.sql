-- uses: stg_users
SELECT DISTINCT user_id, created_at, updated_at, (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000 AS hours
FROM stg_users
