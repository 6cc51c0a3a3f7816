-- uses: fct_entries
WITH counted AS (
    SELECT * FROM fct_entries WHERE status = 'published' AND NOT is_self_entry AND entry_date IS NOT NULL
), days AS (
    SELECT category, unnest(generate_series(DATE '2022-10-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS date_day
    FROM (SELECT DISTINCT category FROM counted)
)
SELECT date_day, days.category,
       count(*) FILTER (entry_date >= date_trunc('month', date_day)) AS entries_mtd,
       count(*) FILTER (entry_date >= make_date(year(date_day) - (month(date_day) < 4)::INT, 4, 1)) AS entries_fytd,
       count(DISTINCT employee_id) FILTER (entry_date >= date_trunc('quarter', date_day)) AS employees_qtd
FROM days LEFT JOIN counted ON counted.category IS NOT DISTINCT FROM days.category AND entry_date <= date_day
GROUP BY date_day, days.category
