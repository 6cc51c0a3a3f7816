-- uses: scd_users, check_castable
SELECT c.*, v.user_id IS NOT NULL AS matched, role, org_name, job_title, valid_from
FROM (
    SELECT DISTINCT id AS entry_id, extract_date, employeeId AS employee_id,
           if(raw_value IS NULL, timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)), NULL) AS changed_at
    FROM entry_changes
    LEFT JOIN (SELECT * FROM check_castable WHERE column_name = 'updatedAt') USING (id, extract_date)
) c
LEFT JOIN scd_users v
    ON v.user_id = employee_id
   AND changed_at >= ifnull(valid_from, TIMESTAMP '-infinity') AND changed_at < ifnull(valid_to, TIMESTAMP 'infinity')
