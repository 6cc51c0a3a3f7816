-- uses: stg_announcement_reactions, team_members
SELECT a.announcement_id, a.board_id, count(reaction_id) AS reactions,
       count(*) FILTER (reaction = 'thumbs_up') AS thumbs_up, count(*) FILTER (reaction = 'heart') AS heart,
       count(*) FILTER (reaction = 'tada') AS tada, count(*) FILTER (reaction = 'eyes') AS eyes,
       min(created_at) AS first_reaction_at, team_size,
       count(DISTINCT t.user_id) AS members_reacting, members_reacting / nullif(team_size, 0) AS reach
FROM (
    SELECT DISTINCT id AS announcement_id, boardId AS board_id,
           (SELECT count(*) FROM team_members t WHERE t.board_id = boardId) AS team_size
    FROM announcements
) a
LEFT JOIN (SELECT DISTINCT * FROM stg_announcement_reactions) r USING (announcement_id)
LEFT JOIN team_members t ON t.board_id = a.board_id AND t.user_id = r.user_id
GROUP BY a.announcement_id, a.board_id, team_size
