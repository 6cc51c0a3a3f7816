-- uses: team_members, stg_entries
SELECT b.board_id, count(user_id) AS team_size, ifnull(sum(published), 0)::BIGINT AS published_entries,
       count(*) FILTER (published > 0) AS active_members,
       active_members / nullif(team_size, 0) AS participation_rate,
       first(user_id ORDER BY published DESC, user_id) FILTER (published > 0) AS top_employee_id
FROM (SELECT DISTINCT id AS board_id FROM boards) b
LEFT JOIN (
    SELECT board_id, user_id,
           (SELECT count(DISTINCT entry_id) FROM stg_entries e
            WHERE e.board_id = t.board_id AND employee_id = t.user_id AND status = 'published'
              AND entry_date BETWEEN '2024-05-31' AND '2024-06-30') AS published
    FROM team_members t
) USING (board_id)
GROUP BY b.board_id
