-- uses: stg_entries
WITH active AS (
    SELECT employee_id, date_trunc('month', entry_date)::DATE AS month_start
    FROM stg_entries WHERE status = 'published' AND employee_id IS NOT NULL AND entry_date <= '2024-06-30'
), cohorts AS (
    SELECT employee_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_employees
    FROM active GROUP BY employee_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_employees,
       count(DISTINCT employee_id) AS active_employees, active_employees / cohort_employees AS retention
FROM active JOIN cohorts USING (employee_id)
GROUP BY cohort_month, month_start, cohort_employees
