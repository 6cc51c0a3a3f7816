-- uses: demo_accounts
SELECT DISTINCT id AS board_id, managerId AS manager_id, name
FROM boards
WHERE managerId IN (SELECT user_id FROM demo_accounts WHERE role = 'manager')
