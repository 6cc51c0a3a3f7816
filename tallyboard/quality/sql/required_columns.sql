SELECT model, unnest(names) AS column_name, names[1] AS key_column
FROM (VALUES
    ('stg_users', ['user_id']),
    ('stg_boards', ['board_id']),
    ('stg_memberships', ['membership_id', 'board_id', 'user_id']),
    ('stg_entries', ['entry_id', 'board_id']),
    ('stg_announcements', ['announcement_id', 'board_id']),
    ('stg_announcement_reactions', ['reaction_id']),
    ('stg_subscriptions', ['subscription_id', 'user_id']),
    ('stg_usage_events', ['usage_event_id']),
    ('stg_support_requests', ['support_request_id']),
    ('plan_pricing', ['plan', 'monthly_price', 'annual_price']),
    ('time_spine', ['date_day']),
    ('int_board_team_size', ['board_id', 'team_size']),
    ('int_entries_enriched', ['entry_id', 'is_self_entry', 'is_first_entry']),
    ('int_subscriptions_current', ['user_id', 'is_paying', 'mrr_amount']),
    ('dim_managers', ['manager_id', 'current_plan', 'is_paying', 'team_size', 'is_activated', 'entry_count']),
    ('dim_teams', ['board_id', 'manager_id', 'team_size', 'manager_plan']),
    ('fct_entries', ['entry_id', 'board_id', 'status', 'is_self_entry', 'is_first_entry']),
    ('fct_subscriptions', ['subscription_id', 'user_id', 'status', 'mrr_amount', 'transition_type']),
    ('mart_manager_health', ['manager_id', 'entries_30d', 'team_size', 'health_status'])
) declared(model, names)
