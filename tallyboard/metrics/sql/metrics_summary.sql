-- uses: dim_managers, fct_entries, fct_subscriptions
SELECT total_managers, new_managers_mtd, active_managers, paying_managers, total_team_size_metric,
       total_team_size_metric / nullif(total_managers, 0) AS avg_team_size,
       paying_managers / nullif(total_managers, 0) AS conversion_rate,
       total_entry_count, team_entries, published_entries, feature_adoption,
       team_entries / nullif(total_managers, 0) AS entries_per_manager,
       published_entries / nullif(total_managers, 0) AS team_adoption_rate,
       mrr, new_subscriptions, churn_count_metric,
       churn_count_metric / nullif(new_subscriptions, 0) AS churn_rate
FROM (
    SELECT count(*) AS total_managers,
           count(*) FILTER (signup_date BETWEEN '2024-06-01' AND '2024-06-30') AS new_managers_mtd,
           count(*) FILTER (is_activated) AS active_managers,
           count(*) FILTER (is_paying) AS paying_managers,
           ifnull(sum(team_size), 0)::BIGINT AS total_team_size_metric
    FROM dim_managers
) POSITIONAL JOIN (
    SELECT count(*) AS total_entry_count,
           count(*) FILTER (NOT is_self_entry) AS team_entries,
           count(*) FILTER (NOT is_self_entry AND status = 'published') AS published_entries,
           count(*) FILTER (is_first_entry) AS feature_adoption
    FROM fct_entries
) POSITIONAL JOIN (
    SELECT sum(mrr_amount)::DECIMAL(18, 2) AS mrr,
           count(*) FILTER (transition_type = 'new') AS new_subscriptions,
           count(*) FILTER (transition_type = 'churn') AS churn_count_metric
    FROM fct_subscriptions
)
