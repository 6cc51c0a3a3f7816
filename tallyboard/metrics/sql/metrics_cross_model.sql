-- uses: dim_managers, fct_entries
SELECT coalesce(e.month_start, m.month_start) AS month_start, coalesce(e.current_plan, m.current_plan) AS current_plan,
       team_entries, published_entries, total_managers,
       team_entries / total_managers AS entries_per_manager,
       published_entries / total_managers AS team_adoption_rate
FROM (
    SELECT date_trunc('month', entry_date)::DATE AS month_start, current_plan,
           count(*) FILTER (NOT is_self_entry) AS team_entries,
           count(*) FILTER (NOT is_self_entry AND status = 'published') AS published_entries
    FROM fct_entries LEFT JOIN dim_managers USING (manager_id) GROUP BY ALL
) e FULL JOIN (
    SELECT date_trunc('month', signup_date)::DATE AS month_start, current_plan, count(*) AS total_managers
    FROM dim_managers GROUP BY ALL
) m ON e.month_start IS NOT DISTINCT FROM m.month_start AND e.current_plan IS NOT DISTINCT FROM m.current_plan
