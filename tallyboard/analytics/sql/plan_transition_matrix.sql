-- uses: subscription_history
SELECT previous_plan AS from_plan, plan AS to_plan, transition_type, count(*) AS moves,
       count(DISTINCT user_id) AS subscribers,
       sum(ifnull(mrr_amount, 0) - ifnull(previous_mrr, 0))::DECIMAL(18, 2) AS mrr_change
FROM subscription_history
WHERE user_id IS NOT NULL AND transition_type <> 'new'
GROUP BY ALL
