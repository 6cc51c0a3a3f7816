-- uses: subscription_history
SELECT subscription_id, plan, status, previous_plan, previous_status FROM subscription_history
