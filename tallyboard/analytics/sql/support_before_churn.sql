-- uses: subscription_history, team_members, stg_support_requests
SELECT subscription_id, s.user_id, s.created_at AS churned_at,
       count(DISTINCT support_request_id) AS requests,
       count(DISTINCT support_request_id) FILTER (request_type = 'bug') AS bug_requests,
       count(DISTINCT r.user_id) AS requesters, max(r.created_at) AS last_request_at
FROM subscription_history s
JOIN (SELECT manager_id, user_id FROM team_members UNION SELECT user_id, user_id FROM subscriptions) people
    ON people.manager_id = s.user_id
LEFT JOIN stg_support_requests r
    ON r.user_id = people.user_id AND r.created_at >= s.created_at - INTERVAL 90 DAY AND r.created_at < s.created_at
WHERE transition_type = 'churn' AND s.created_at IS NOT NULL
GROUP BY ALL
