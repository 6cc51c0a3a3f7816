-- uses: reporting_links
WITH RECURSIVE placed(user_id, top_user_id, depth) USING KEY (user_id) AS (
    SELECT DISTINCT id, id, 0 FROM users WHERE id NOT IN (SELECT user_id FROM reporting_links)
    UNION ALL
    SELECT l.user_id, min(p.top_user_id), min(p.depth) + 1
    FROM placed p JOIN reporting_links l ON l.manager_id = p.user_id
    WHERE l.user_id NOT IN (SELECT user_id FROM recurring.placed)
    GROUP BY l.user_id
)
SELECT u.id AS user_id, top_user_id, depth,
       (SELECT count(*) FROM reporting_links WHERE manager_id = u.id) AS direct_reports
FROM (SELECT DISTINCT id FROM users) u LEFT JOIN placed ON placed.user_id = u.id
