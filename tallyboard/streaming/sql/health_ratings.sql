-- uses: mart_manager_health
SELECT * EXCLUDE (team_size, current_plan) FROM mart_manager_health
