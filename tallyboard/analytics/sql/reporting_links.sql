-- uses: team_members
SELECT DISTINCT user_id, manager_id
FROM team_members
WHERE user_id IN (SELECT id FROM users) AND manager_id IN (SELECT id FROM users)
