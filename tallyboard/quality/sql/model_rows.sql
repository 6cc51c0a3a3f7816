-- uses: stg_users, stg_boards, stg_memberships, stg_entries, stg_announcements, stg_announcement_reactions
-- uses: stg_subscriptions, stg_usage_events, stg_support_requests, time_spine
-- uses: int_board_team_size, int_entries_enriched, int_subscriptions_current
-- uses: dim_managers, dim_teams, fct_entries, fct_subscriptions, mart_manager_health
-- Every row of every model as JSON, with the name of the model's key.
SELECT 'stg_users' AS model, 'user_id' AS key_column, to_json(r) AS cells FROM stg_users r
UNION ALL SELECT 'stg_boards', 'board_id', to_json(r) FROM stg_boards r
UNION ALL SELECT 'stg_memberships', 'membership_id', to_json(r) FROM stg_memberships r
UNION ALL SELECT 'stg_entries', 'entry_id', to_json(r) FROM stg_entries r
UNION ALL SELECT 'stg_announcements', 'announcement_id', to_json(r) FROM stg_announcements r
UNION ALL SELECT 'stg_announcement_reactions', 'reaction_id', to_json(r) FROM stg_announcement_reactions r
UNION ALL SELECT 'stg_subscriptions', 'subscription_id', to_json(r) FROM stg_subscriptions r
UNION ALL SELECT 'stg_usage_events', 'usage_event_id', to_json(r) FROM stg_usage_events r
UNION ALL SELECT 'stg_support_requests', 'support_request_id', to_json(r) FROM stg_support_requests r
UNION ALL SELECT 'plan_pricing', 'plan', to_json(r) FROM plan_pricing r
UNION ALL SELECT 'time_spine', 'date_day', to_json(r) FROM time_spine r
UNION ALL SELECT 'int_board_team_size', 'board_id', to_json(r) FROM int_board_team_size r
UNION ALL SELECT 'int_entries_enriched', 'entry_id', to_json(r) FROM int_entries_enriched r
UNION ALL SELECT 'int_subscriptions_current', 'user_id', to_json(r) FROM int_subscriptions_current r
UNION ALL SELECT 'dim_managers', 'manager_id', to_json(r) FROM dim_managers r
UNION ALL SELECT 'dim_teams', 'board_id', to_json(r) FROM dim_teams r
UNION ALL SELECT 'fct_entries', 'entry_id', to_json(r) FROM fct_entries r
UNION ALL SELECT 'fct_subscriptions', 'subscription_id', to_json(r) FROM fct_subscriptions r
UNION ALL SELECT 'mart_manager_health', 'manager_id', to_json(r) FROM mart_manager_health r
