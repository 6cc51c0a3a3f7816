-- uses: monthly_user_revenue
SELECT month_start,
       sum(was)::DECIMAL(18, 2) AS opening_mrr,
       sum(if(was = 0 AND NOT has_paid, revenue, 0))::DECIMAL(18, 2) AS new_mrr,
       sum(if(was = 0 AND has_paid, revenue, 0))::DECIMAL(18, 2) AS reactivation_mrr,
       sum(if(was > 0 AND revenue > was, revenue - was, 0))::DECIMAL(18, 2) AS expansion_mrr,
       sum(if(revenue > 0 AND revenue < was, was - revenue, 0))::DECIMAL(18, 2) AS contraction_mrr,
       sum(if(revenue = 0, was, 0))::DECIMAL(18, 2) AS churned_mrr,
       sum(revenue)::DECIMAL(18, 2) AS closing_mrr,
       count(*) FILTER (revenue > 0) AS paying_users
FROM (
    SELECT *, lag(revenue, 1, 0) OVER months AS was,
           bool_or(revenue > 0) OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS TRUE AS has_paid
    FROM monthly_user_revenue
    WINDOW months AS (PARTITION BY user_id ORDER BY month_start)
)
GROUP BY month_start
