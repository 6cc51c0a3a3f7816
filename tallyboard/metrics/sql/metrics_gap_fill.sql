-- uses: time_spine, manager_accounts, fct_entries, fct_subscriptions
SELECT *, team_entries / nullif(total_managers, 0) AS entries_per_manager
FROM (
    SELECT date_day,
           (SELECT count(*) FROM manager_accounts WHERE signup_date = date_day) AS total_managers,
           (SELECT count(*) FROM fct_entries WHERE entry_date = date_day AND NOT is_self_entry) AS team_entries,
           ifnull((SELECT sum(mrr_amount) FROM fct_subscriptions WHERE current_period_end::DATE = date_day), 0)
               ::DECIMAL(18, 2) AS mrr
    FROM time_spine
)
