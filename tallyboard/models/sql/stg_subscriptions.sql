SELECT id AS subscription_id, user_id, dodo_customer_id, dodo_subscription_id, plan, billing_cycle,
       status, timezone('UTC', current_period_end::TIMESTAMPTZ) AS current_period_end,
       is_complimentary = 'True' AS is_complimentary,
       timezone('UTC', created_at::TIMESTAMPTZ) AS created_at,
       timezone('UTC', updated_at::TIMESTAMPTZ) AS updated_at,
       TIMESTAMP '2024-06-30 05:30:00' AS _loaded_at
FROM subscriptions
