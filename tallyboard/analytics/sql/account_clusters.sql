-- uses: reporting_links, int_subscriptions_current
WITH RECURSIVE labelled(user_id, account_id) USING KEY (user_id) AS (
    SELECT DISTINCT id, id FROM users
    UNION ALL
    SELECT known.user_id, min(changed.account_id)
    FROM labelled changed
    JOIN (
        SELECT user_id AS here, manager_id AS there FROM reporting_links
        UNION SELECT manager_id, user_id FROM reporting_links
    ) ON here = changed.user_id
    JOIN recurring.labelled known ON known.user_id = there AND changed.account_id < known.account_id
    GROUP BY known.user_id
)
SELECT user_id, account_id, count(*) OVER account AS account_users,
       count(*) FILTER (role = 'manager') OVER account AS account_managers,
       ifnull(sum(mrr_amount) OVER account, 0)::DECIMAL(18, 2) AS account_mrr
FROM labelled
JOIN (SELECT DISTINCT id AS user_id, role FROM users) USING (user_id)
LEFT JOIN int_subscriptions_current USING (user_id)
WINDOW account AS (PARTITION BY account_id)
