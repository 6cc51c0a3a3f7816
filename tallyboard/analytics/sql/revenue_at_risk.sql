-- uses: mart_manager_health, int_subscriptions_current
SELECT health_status, h.current_plan, count(*) AS managers, count(*) FILTER (is_paying) AS paying_managers,
       ifnull(sum(mrr_amount), 0)::DECIMAL(18, 2) AS current_mrr,
       ifnull(sum(mrr_amount) FILTER (current_period_end::DATE BETWEEN '2024-06-30' AND '2024-07-30'), 0)
           ::DECIMAL(18, 2) AS renewing_mrr,
       ifnull(sum(mrr_amount), 0)::DOUBLE / nullif(sum(sum(mrr_amount)) OVER (), 0)::DOUBLE AS mrr_share
FROM mart_manager_health h LEFT JOIN int_subscriptions_current ON user_id = manager_id
GROUP BY health_status, h.current_plan
