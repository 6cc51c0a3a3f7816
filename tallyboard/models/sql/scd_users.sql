-- uses: user_states
SELECT * EXCLUDE (extract_date),
       md5(user_id || '|' || ifnull(epoch_us(updated_at)::VARCHAR, '')) AS scd_id,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY extract_date) AS valid_to
FROM (
    SELECT * FROM user_states
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 0
         OR updated_at > ifnull(max(updated_at) OVER earlier, TIMESTAMP '-infinity')
)
