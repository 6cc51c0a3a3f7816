SELECT DISTINCT id AS user_id, email, role
FROM users
WHERE starts_with(email, 'seed.') AND ends_with(email, '@example.com')
