-- uses: fct_subscriptions
SELECT date_trunc('month', current_period_end)::DATE AS metric_time,
       count(*) FILTER (transition_type = 'new') AS new_subscriptions
FROM fct_subscriptions
GROUP BY metric_time
