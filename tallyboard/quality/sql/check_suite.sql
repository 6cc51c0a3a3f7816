-- uses: check_unique, check_not_null, check_accepted_values, check_relationships
SELECT model, column_name, check_name, sum(failures)::BIGINT AS failures, sum(failures) = 0 AS passed
FROM (
    SELECT model, key_column AS column_name, 'unique' AS check_name, 0 AS failures FROM required_columns
    UNION ALL SELECT model, column_name, 'unique', 1 FROM check_unique
    UNION ALL SELECT model, column_name, 'not_null', 0 FROM required_columns
    UNION ALL SELECT model, column_name, 'not_null', null_rows FROM check_not_null
    UNION ALL SELECT model, column_name, 'accepted_values', 0 FROM coded_columns
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM check_accepted_values
    UNION ALL SELECT model, column_name, 'relationships', 0 FROM foreign_keys
    UNION ALL SELECT model, column_name, 'relationships', orphan_rows FROM check_relationships
    UNION ALL SELECT 'fct_subscriptions', 'mrr_amount', 'mrr_never_negative', count(*)
              FROM fct_subscriptions WHERE mrr_amount < 0
    UNION ALL SELECT 'mart_manager_health', 'health_status', 'active_lte_total',
                     (count(*) > (SELECT count(*) FROM dim_managers))::INT
              FROM mart_manager_health WHERE health_status <> 'churning'
)
GROUP BY model, column_name, check_name
