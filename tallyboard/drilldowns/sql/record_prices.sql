SELECT DISTINCT id AS subscription_id, plan, monthly_price, annual_price
FROM subscriptions LEFT JOIN plan_pricing USING (plan)
