-- uses: dim_managers, fct_entries, fct_subscriptions
SELECT (year(starts) - (month(starts) < 4)::INT)::INT AS fiscal_year, [4, 1, 2, 3][quarter(starts)] AS fiscal_quarter,
       max(total_managers) AS total_managers, max(conversion_rate) AS conversion_rate,
       max(team_entries) AS team_entries, max(feature_adoption) AS feature_adoption,
       max(mrr) AS mrr, max(churn_rate) AS churn_rate
FROM (
    SELECT date_trunc('quarter', signup_date)::DATE AS starts, count(*) AS total_managers,
           avg(is_paying::INT) AS conversion_rate
    FROM dim_managers GROUP BY ALL
    UNION ALL BY NAME
    SELECT date_trunc('quarter', entry_date)::DATE AS starts, count(*) FILTER (NOT is_self_entry) AS team_entries,
           count(*) FILTER (is_first_entry) AS feature_adoption
    FROM fct_entries GROUP BY ALL
    UNION ALL BY NAME
    SELECT date_trunc('quarter', current_period_end)::DATE AS starts, sum(mrr_amount)::DECIMAL(18, 2) AS mrr,
           count_if(transition_type = 'churn') / nullif(count_if(transition_type = 'new'), 0) AS churn_rate
    FROM fct_subscriptions GROUP BY ALL
)
GROUP BY starts
