-- uses: fct_subscriptions
SELECT date_trunc('month', current_period_end)::DATE AS month_start, sum(mrr_amount)::DECIMAL(18, 2) AS mrr,
       count(*) FILTER (transition_type = 'new') AS new_subscriptions,
       count(*) FILTER (transition_type = 'churn') AS churn_count_metric,
       churn_count_metric / nullif(new_subscriptions, 0) AS churn_rate
FROM fct_subscriptions
GROUP BY month_start
