-- uses: subscription_history
SELECT subscription_id, user_id, created_at, transition_type
FROM subscription_history
WHERE transition_type <> 'unchanged'
