-- uses: fct_subscriptions, int_subscriptions_current
SELECT c.user_id, c.subscription_id AS current_subscription_id,
       count(*) FILTER (h.mrr_amount <> 0) AS billed_records,
       sum(ifnull(h.mrr_amount, 0))::DECIMAL(18, 2) AS history_mrr,
       ifnull(c.mrr_amount, 0)::DECIMAL(18, 2) AS current_mrr,
       (history_mrr - current_mrr)::DECIMAL(18, 2) AS overstated_by
FROM int_subscriptions_current c JOIN fct_subscriptions h ON h.user_id = c.user_id
GROUP BY c.user_id, c.subscription_id, c.mrr_amount
HAVING overstated_by <> 0
