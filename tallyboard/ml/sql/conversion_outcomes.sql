-- uses: dim_managers
SELECT manager_id, is_paying FROM dim_managers WHERE signup_date BETWEEN '2024-01-01' AND '2024-05-31'
