-- uses: dim_managers, fct_entries, fct_subscriptions
SELECT metric_time, current_plan, max(signups) AS total_managers, max(conversion_rate) AS conversion_rate,
       max(logged) AS team_entries, max(logged) / max(signups) AS entries_per_manager,
       max(mrr) AS mrr, max(churn_rate) AS churn_rate
FROM (
    SELECT date_trunc('quarter', signup_date)::DATE AS metric_time, current_plan, count(*) AS signups,
           avg(is_paying::INT) AS conversion_rate
    FROM dim_managers GROUP BY ALL
    UNION ALL BY NAME
    SELECT date_trunc('quarter', entry_date)::DATE AS metric_time, current_plan,
           count(*) FILTER (NOT is_self_entry) AS logged
    FROM fct_entries LEFT JOIN dim_managers USING (manager_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT date_trunc('quarter', current_period_end)::DATE AS metric_time, current_plan,
           sum(mrr_amount)::DECIMAL(18, 2) AS mrr,
           count_if(transition_type = 'churn') / nullif(count_if(transition_type = 'new'), 0) AS churn_rate
    FROM fct_subscriptions LEFT JOIN dim_managers ON manager_id = user_id GROUP BY ALL
)
GROUP BY metric_time, current_plan
