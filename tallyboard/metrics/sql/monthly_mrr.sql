-- uses: fct_subscriptions
SELECT date_trunc('month', current_period_end)::DATE AS metric_time,
       sum(mrr_amount)::DECIMAL(18, 2) AS mrr
FROM fct_subscriptions
GROUP BY metric_time
