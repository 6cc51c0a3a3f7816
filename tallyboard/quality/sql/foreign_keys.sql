SELECT * FROM (VALUES
    ('stg_memberships', 'board_id', 'stg_boards'),
    ('stg_entries', 'board_id', 'stg_boards'),
    ('stg_announcements', 'board_id', 'stg_boards'),
    ('stg_memberships', 'user_id', 'stg_users'),
    ('stg_subscriptions', 'user_id', 'stg_users'),
    ('fct_subscriptions', 'user_id', 'stg_users'),
    ('dim_managers', 'manager_id', 'stg_users'),
    ('dim_teams', 'manager_id', 'dim_managers'),
    ('mart_manager_health', 'manager_id', 'dim_managers'),
    ('fct_entries', 'board_id', 'dim_teams')
) declared(model, column_name, parent_model)
