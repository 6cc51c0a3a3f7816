-- Every state of every user that an extract saw. The full extract is older than any daily one.
SELECT DISTINCT id AS user_id, authUserId AS auth_user_id, fullName AS full_name, email, role,
       orgName AS org_name, jobTitle AS job_title, linkedinUrl AS linkedin_profile_url,
       birthday::DATE AS birthday,
       timezone('UTC', createdAt::TIMESTAMPTZ) AS created_at,
       timezone('UTC', updatedAt::TIMESTAMPTZ) AS updated_at,
       extract_date
FROM (SELECT *, DATE '0001-01-01' AS extract_date FROM users UNION ALL BY NAME SELECT * FROM user_changes)
