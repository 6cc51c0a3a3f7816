-- uses: entry_states, user_states
SELECT sweep_no, table_name, run_date, state, published_rows, if(state = 'expired', 0, published_rows) AS stored_rows
FROM (
    SELECT sweep_no, table_name, DATE '2024-06-30' + days AS run_date,
           CASE WHEN days = 3 THEN 'live' WHEN 3 - days >= grace_days THEN 'expired' ELSE 'retained' END AS state,
           if(table_name = 'users',
              (SELECT count(DISTINCT user_id) FROM user_states WHERE extract_date <= DATE '2024-06-30' + days),
              (SELECT count(DISTINCT id) FROM entry_states WHERE extract_date <= DATE '2024-06-30' + days)
           ) AS published_rows
    FROM (VALUES (1, 2), (2, 0)) sweeps(sweep_no, grace_days),
         (VALUES ('users'), ('entries'), ('fct_entries')) tables(table_name),
         (VALUES (0), (1), (2), (3)) runs(days)
)
