-- uses: stg_users
SELECT DISTINCT user_id AS manager_id, email, created_at::DATE AS signup_date
FROM stg_users
WHERE role = 'manager'
