-- uses: mart_manager_health
SELECT count(*) AS active_count, (SELECT count(*) FROM dim_managers) AS total_count,
       count(*) > (SELECT count(*) FROM dim_managers) AS violated
FROM mart_manager_health
WHERE health_status <> 'churning'
