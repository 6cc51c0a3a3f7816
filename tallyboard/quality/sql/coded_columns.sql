SELECT split_part(place, '.', 1) AS model, split_part(place, '.', 2) AS column_name, accepted
FROM (
    SELECT unnest(places) AS place, accepted
    FROM (VALUES
        (['stg_users.role'], ['manager', 'reportee']),
        (['stg_entries.visibility', 'fct_entries.visibility'], ['shared', 'manager_private']),
        (['fct_entries.status'], ['draft', 'pending_approval', 'published']),
        (['stg_announcement_reactions.reaction'], ['thumbs_up', 'heart', 'tada', 'eyes']),
        (['stg_subscriptions.plan', 'fct_subscriptions.plan', 'plan_pricing.plan',
          'dim_managers.current_plan', 'dim_teams.manager_plan'], ['free', 'pro', 'pro_plus']),
        (['stg_subscriptions.status', 'fct_subscriptions.status'],
         ['active', 'canceled', 'past_due', 'expired', 'complimentary']),
        (['fct_subscriptions.transition_type'], ['new', 'upgrade', 'downgrade', 'churn', 'unchanged']),
        (['mart_manager_health.health_status'], ['healthy', 'at_risk', 'churning'])
    ) declared(places, accepted)
)
