-- Each rule's first failed test.
WITH m AS (
    SELECT job_code,
           CASE WHEN job_code IS NULL OR trim(job_code) = '' THEN 'job_code is empty'
                WHEN project_type IS NULL OR trim(project_type) = '' THEN 'project_type is empty'
                WHEN max_hours IS NULL OR max_hours NOT BETWEEN 0 AND 24 THEN 'max_hours not within 0-24'
                WHEN break_hours IS NULL OR break_hours NOT BETWEEN 0 AND 24 THEN 'break_hours not within 0-24'
                WHEN travel_hours IS NULL OR travel_hours NOT BETWEEN 0 AND 24 THEN 'travel_hours not within 0-24'
                WHEN project_type IN ('Bus', 'Site') AND travel_hours <> 0 THEN 'travel_hours must be 0 for Bus and Site'
           END AS message
    FROM job_rules
)
SELECT job_code, CASE WHEN message IS NULL THEN 'ok' ELSE 'failed' END AS status, message FROM m
