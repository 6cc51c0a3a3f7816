-- uses: int_subscriptions_current
SELECT current_plan, count(*) AS subscribers, count(*) FILTER (is_paying) AS paying_subscribers,
       ifnull(sum(mrr_amount), 0)::DECIMAL(18, 2) AS current_mrr
FROM int_subscriptions_current WHERE user_id IS NOT NULL GROUP BY ALL
