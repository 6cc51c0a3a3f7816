-- uses: source_rows, model_rows, check_suite
SELECT layer, relation_name, row_count,
       (SELECT count(*) FROM check_suite WHERE model = relation_name AND NOT passed) AS failed_checks,
       CASE relation_name
           WHEN 'dim_managers' THEN (SELECT sum(entry_count)::DECIMAL(18, 2) FROM dim_managers)
           WHEN 'dim_teams' THEN (SELECT sum(team_size)::DECIMAL(18, 2) FROM dim_teams)
           WHEN 'fct_entries' THEN (SELECT count_if(is_first_entry)::DECIMAL(18, 2) FROM fct_entries)
           WHEN 'fct_subscriptions' THEN (SELECT sum(mrr_amount)::DECIMAL(18, 2) FROM fct_subscriptions)
           WHEN 'mart_manager_health' THEN (SELECT sum(entries_30d)::DECIMAL(18, 2) FROM mart_manager_health)
       END AS control_total
FROM (
    SELECT 'raw' AS layer, table_name AS relation_name, count(*) AS row_count FROM source_rows GROUP BY ALL
    UNION ALL
    SELECT CASE WHEN starts_with(model, 'int_') THEN 'intermediate'
                WHEN split_part(model, '_', 1) IN ('dim', 'fct', 'mart') THEN 'marts'
                ELSE 'staging'
           END, model, count(*)
    FROM model_rows GROUP BY ALL
    UNION ALL
    SELECT 'snapshots', 'scd_users', count(DISTINCT id) FROM users
)
