-- uses: monthly_user_revenue
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(*) AS cohort_users, count(*) FILTER (revenue > 0) AS paying_users,
       sum(revenue)::DECIMAL(18, 2) AS mrr,
       avg((revenue > 0)::INT) AS user_retention,
       sum(revenue)::DOUBLE / sum(first_revenue)::DOUBLE AS revenue_retention
FROM monthly_user_revenue
JOIN (
    SELECT user_id, min(month_start) AS cohort_month, arg_min(revenue, month_start) AS first_revenue
    FROM monthly_user_revenue WHERE revenue > 0 GROUP BY user_id
) USING (user_id)
WHERE month_start >= cohort_month
GROUP BY cohort_month, month_start
