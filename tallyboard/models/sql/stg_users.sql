SELECT id AS user_id, authUserId AS auth_user_id, fullName AS full_name, email, role,
       orgName AS org_name, jobTitle AS job_title, linkedinUrl AS linkedin_profile_url,
       birthday::DATE AS birthday,
       timezone('UTC', createdAt::TIMESTAMPTZ) AS created_at,
       timezone('UTC', updatedAt::TIMESTAMPTZ) AS updated_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM users
