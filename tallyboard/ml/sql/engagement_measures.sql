-- uses: mart_manager_health
SELECT manager_id, d.team_size, entry_count, entries_30d
FROM dim_managers d JOIN mart_manager_health USING (manager_id)
