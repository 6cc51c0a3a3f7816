-- uses: fct_subscriptions
SELECT date_trunc('month', current_period_end)::DATE AS metric_time,
       count(*) FILTER (transition_type = 'churn') AS churn_count_metric
FROM fct_subscriptions
GROUP BY metric_time
