-- uses: dim_managers
SELECT * EXCLUDE (entry_count) FROM dim_managers
