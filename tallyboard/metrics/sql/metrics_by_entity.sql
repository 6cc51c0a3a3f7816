-- uses: dim_managers, fct_entries, fct_subscriptions
SELECT coalesce(e.current_plan, s.current_plan) AS current_plan, coalesce(e.is_paying, s.is_paying) AS is_paying,
       team_entries, published_entries, feature_adoption, mrr, new_subscriptions, churn_count_metric
FROM (
    SELECT current_plan, is_paying,
           count(*) FILTER (NOT is_self_entry) AS team_entries,
           count(*) FILTER (NOT is_self_entry AND status = 'published') AS published_entries,
           count(*) FILTER (is_first_entry) AS feature_adoption
    FROM fct_entries LEFT JOIN dim_managers USING (manager_id) GROUP BY ALL
) e FULL JOIN (
    SELECT current_plan, is_paying, sum(mrr_amount)::DECIMAL(18, 2) AS mrr,
           count(*) FILTER (transition_type = 'new') AS new_subscriptions,
           count(*) FILTER (transition_type = 'churn') AS churn_count_metric
    FROM fct_subscriptions LEFT JOIN dim_managers ON manager_id = user_id GROUP BY ALL
) s ON e.current_plan IS NOT DISTINCT FROM s.current_plan AND e.is_paying IS NOT DISTINCT FROM s.is_paying
