SELECT DISTINCT ON (id) * EXCLUDE (extract_date)
FROM (SELECT * FROM users UNION ALL BY NAME SELECT * FROM user_changes)
ORDER BY id, extract_date DESC NULLS LAST
