-- uses: user_states
SELECT user_id, email, role, org_name, job_title, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
FROM (
    SELECT DISTINCT ON (user_id, updated_at) * FROM user_states
    WHERE updated_at IS NOT NULL ORDER BY user_id, updated_at, extract_date
)
