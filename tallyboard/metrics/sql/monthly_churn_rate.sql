-- uses: fct_subscriptions
SELECT date_trunc('month', current_period_end)::DATE AS metric_time,
       count_if(transition_type = 'churn') / nullif(count_if(transition_type = 'new'), 0) AS churn_rate
FROM fct_subscriptions
GROUP BY metric_time
