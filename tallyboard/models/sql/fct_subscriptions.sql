-- uses: subscription_history
SELECT subscription_id, user_id, plan, billing_cycle, status, is_complimentary, current_period_end,
       mrr_amount, transition_type
FROM subscription_history
