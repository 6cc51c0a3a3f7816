-- uses: source_rows
SELECT table_name, checked_at, newest_at,
       (epoch_us(checked_at) - epoch_us(newest_at)) / 3600000000 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 49 THEN 'error' WHEN age_hours > 25 THEN 'warn' ELSE 'pass' END
           AS status
FROM (
    SELECT table_name, max(timezone('UTC', (cells ->> changed_column)::TIMESTAMPTZ)) AS newest_at,
           unnest(['2024-06-30 12:00:00', '2024-07-01 12:00:00', '2024-07-02 12:00:00'])::TIMESTAMP AS checked_at
    FROM (
        SELECT *, CASE WHEN table_name = 'subscriptions' THEN 'updated_at'
                       WHEN table_name = 'memberships' THEN 'joinedAt'
                       WHEN table_name = 'usage_events' THEN 'created_at'
                       WHEN table_name IN ('announcement_reactions', 'support_requests') THEN 'createdAt'
                       ELSE 'updatedAt'
                  END AS changed_column
        FROM source_rows
    )
    GROUP BY table_name
)
